-- uses: screened_claims
SELECT
    clm_id, prf_physn_npi_1, COLUMNS('^rule_'), risk_score, anomaly_score, is_priority
FROM screened_claims
