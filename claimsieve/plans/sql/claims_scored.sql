-- uses: scored_claims
SELECT clm_id, anomaly_score, rule_count, anomaly_score >= 0.85 AS is_priority FROM scored_claims
