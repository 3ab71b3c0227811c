-- uses: screened_claims
SELECT
    clm_id, date_trunc('month', clm_from_dt)::DATE AS claim_month, bene_id, prf_physn_npi_1,
    sp_state_code, hcpcs_cd_1, line_nch_pmt_amt_1,
    if(provider_p95 > 0, line_nch_pmt_amt_1 / provider_p95, NULL) AS amt_to_p95_ratio,
    rule_count, rule_count > 0 AS is_flagged, risk_score, anomaly_score, is_priority
FROM screened_claims
