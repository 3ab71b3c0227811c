-- uses: scored_claims, priority_cutoff
SELECT *, anomaly_score >= p_cut AS is_priority
FROM (SELECT *, (SELECT p_cut FROM priority_cutoff) AS p_cut FROM scored_claims)
