-- uses: screened_claims
SELECT
    prf_physn_npi_1,
    (row_number() OVER (PARTITION BY prf_physn_npi_1 ORDER BY anomaly_score DESC, clm_id))::INT
        AS claim_rank,
    clm_id, line_nch_pmt_amt_1, rule_count, anomaly_score, is_priority
FROM screened_claims
WHERE prf_physn_npi_1 IS NOT NULL
QUALIFY claim_rank <= 3
