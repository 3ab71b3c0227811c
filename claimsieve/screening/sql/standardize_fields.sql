-- uses: claim_features
SELECT
    clm_id, bene_id, sp_state_code, bene_county_cd, sex, race, chronic_ckd, prf_physn_npi_1,
    icd9_dgns_cd_1, hcpcs_cd_1, line_nch_pmt_amt_1
FROM claim_features
