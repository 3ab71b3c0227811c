-- uses: screened_claims
SELECT clm_id, anomaly_score, rule_count, is_priority FROM screened_claims
