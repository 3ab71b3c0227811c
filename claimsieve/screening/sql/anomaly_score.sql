-- uses: scored_claims
SELECT clm_id, anomaly_score, rule_count FROM scored_claims
