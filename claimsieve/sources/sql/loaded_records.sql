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
    record['bene_hi_cvrage_tot_mons']::INT AS bene_hi_cvrage_tot_mons,
    record['bene_smi_cvrage_tot_mons']::INT AS bene_smi_cvrage_tot_mons,
    record['bene_hmo_cvrage_tot_mons']::INT AS bene_hmo_cvrage_tot_mons,
    record['plan_cvrg_mos_num']::INT AS plan_cvrg_mos_num,
    record['sp_alzhdmta']::INT AS sp_alzhdmta,
    record['sp_chf']::INT AS sp_chf,
    record['sp_chrnkidn']::INT AS sp_chrnkidn,
    record['sp_cncr']::INT AS sp_cncr,
    record['sp_copd']::INT AS sp_copd,
    record['sp_depressn']::INT AS sp_depressn,
    record['sp_diabetes']::INT AS sp_diabetes,
    record['sp_ischmcht']::INT AS sp_ischmcht,
    record['sp_osteoprs']::INT AS sp_osteoprs,
    record['sp_ra_oa']::INT AS sp_ra_oa,
    record['sp_strketia']::INT AS sp_strketia,
    record['medreimb_ip']::DECIMAL(18, 2) AS medreimb_ip,
    record['benres_ip']::DECIMAL(18, 2) AS benres_ip,
    record['pppymt_ip']::DECIMAL(18, 2) AS pppymt_ip,
    record['medreimb_op']::DECIMAL(18, 2) AS medreimb_op,
    record['benres_op']::DECIMAL(18, 2) AS benres_op,
    record['pppymt_op']::DECIMAL(18, 2) AS pppymt_op,
    record['medreimb_car']::DECIMAL(18, 2) AS medreimb_car,
    record['benres_car']::DECIMAL(18, 2) AS benres_car,
    record['pppymt_car']::DECIMAL(18, 2) AS pppymt_car,
    record['clm_id']::BIGINT AS clm_id,
    record['clm_from_dt'] AS clm_from_dt,
    record['clm_thru_dt'] AS clm_thru_dt,
    record['icd9_dgns_cd_1'] AS icd9_dgns_cd_1,
    record['prf_physn_npi_1']::BIGINT AS prf_physn_npi_1,
    record['hcpcs_cd_1'] AS hcpcs_cd_1,
    record['line_nch_pmt_amt_1']::DECIMAL(18, 2) AS line_nch_pmt_amt_1,
    record['line_bene_ptb_ddctbl_amt_1']::DECIMAL(18, 2) AS line_bene_ptb_ddctbl_amt_1,
    record['line_coinsrnc_amt_1']::DECIMAL(18, 2) AS line_coinsrnc_amt_1,
    record['line_prcsg_ind_cd_1'] AS line_prcsg_ind_cd_1,
    record['line_icd9_dgns_cd_1'] AS line_icd9_dgns_cd_1
FROM (
    SELECT file_name, line_no, map(list(column_name), list(loaded)) AS record
    FROM delivered_fields
    WHERE column_name IS NOT NULL
    GROUP BY ALL
)
