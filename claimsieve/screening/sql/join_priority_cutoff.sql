-- uses: screened_claims
SELECT clm_id, anomaly_score, p_cut, is_priority FROM screened_claims
