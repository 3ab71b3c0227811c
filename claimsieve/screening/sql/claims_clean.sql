-- uses: claim_features, provider_payment_percentiles
SELECT
    clm_id, bene_id, prf_physn_npi_1, sp_state_code, bene_county_cd, age, sex, race, coverage_mos,
    chronic_ckd, clm_from_dt, clm_thru_dt, los_days, icd9_dgns_cd_1, hcpcs_cd_1, line_nch_pmt_amt_1,
    pt_liability, total_reimb, provider_median, provider_p95,
    if(provider_p95 > 0, line_nch_pmt_amt_1 / provider_p95, NULL) AS amt_to_p95_ratio
FROM claim_features LEFT JOIN provider_payment_percentiles USING (prf_physn_npi_1)
