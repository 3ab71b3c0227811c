-- uses: scored_claims
SELECT
    clm_id, prf_physn_npi_1, line_nch_pmt_amt_1, provider_p95, rule_count, risk_score
FROM scored_claims
