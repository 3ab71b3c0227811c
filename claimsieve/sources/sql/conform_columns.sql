-- uses: delivered_fields
SELECT
    file_name,
    line_no,
    record['desynpuf_id'] AS desynpuf_id,
    record['bene_birth_dt'] AS bene_birth_dt,
    record['bene_death_dt'] AS bene_death_dt,
    record['bene_sex_ident_cd'] AS bene_sex_ident_cd,
    record['bene_race_cd'] AS bene_race_cd,
    record['bene_esrd_ind'] AS bene_esrd_ind,
    record['sp_state_code'] AS sp_state_code,
    record['bene_county_cd'] AS bene_county_cd,
    record['bene_hi_cvrage_tot_mons'] AS bene_hi_cvrage_tot_mons,
    record['bene_smi_cvrage_tot_mons'] AS bene_smi_cvrage_tot_mons,
    record['bene_hmo_cvrage_tot_mons'] AS bene_hmo_cvrage_tot_mons,
    record['plan_cvrg_mos_num'] AS plan_cvrg_mos_num,
    record['sp_alzhdmta'] AS sp_alzhdmta,
    record['sp_chf'] AS sp_chf,
    record['sp_chrnkidn'] AS sp_chrnkidn,
    record['sp_cncr'] AS sp_cncr,
    record['sp_copd'] AS sp_copd,
    record['sp_depressn'] AS sp_depressn,
    record['sp_diabetes'] AS sp_diabetes,
    record['sp_ischmcht'] AS sp_ischmcht,
    record['sp_osteoprs'] AS sp_osteoprs,
    record['sp_ra_oa'] AS sp_ra_oa,
    record['sp_strketia'] AS sp_strketia,
    record['medreimb_ip'] AS medreimb_ip,
    record['benres_ip'] AS benres_ip,
    record['pppymt_ip'] AS pppymt_ip,
    record['medreimb_op'] AS medreimb_op,
    record['benres_op'] AS benres_op,
    record['pppymt_op'] AS pppymt_op,
    record['medreimb_car'] AS medreimb_car,
    record['benres_car'] AS benres_car,
    record['pppymt_car'] AS pppymt_car,
    record['clm_id'] AS clm_id,
    record['clm_from_dt'] AS clm_from_dt,
    record['clm_thru_dt'] AS clm_thru_dt,
    record['icd9_dgns_cd_1'] AS icd9_dgns_cd_1,
    record['prf_physn_npi_1'] AS prf_physn_npi_1,
    record['hcpcs_cd_1'] AS hcpcs_cd_1,
    record['line_nch_pmt_amt_1'] AS line_nch_pmt_amt_1,
    record['line_bene_ptb_ddctbl_amt_1'] AS line_bene_ptb_ddctbl_amt_1,
    record['line_coinsrnc_amt_1'] AS line_coinsrnc_amt_1,
    record['line_prcsg_ind_cd_1'] AS line_prcsg_ind_cd_1,
    record['line_icd9_dgns_cd_1'] AS line_icd9_dgns_cd_1
FROM (
    SELECT file_name, line_no, map(list(column_name), list(delivered)) AS record
    FROM delivered_fields
    WHERE column_name IS NOT NULL
    GROUP BY ALL
)
