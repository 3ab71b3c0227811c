-- uses: screened_claims
SELECT
    clm_id, row_number() OVER (ORDER BY anomaly_score DESC, clm_id) AS queue_position,
    bene_id, prf_physn_npi_1, clm_from_dt, hcpcs_cd_1, line_nch_pmt_amt_1,
    COLUMNS('^rule_'), anomaly_score
FROM screened_claims
WHERE is_priority
