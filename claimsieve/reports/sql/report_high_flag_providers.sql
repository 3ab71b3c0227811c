-- uses: scored_claims
SELECT
    prf_physn_npi_1, claims_cnt, flag_rate, risk_score,
    count(*) FILTER (rule_dup) AS n_dup,
    count(*) FILTER (rule_cov) AS n_cov,
    count(*) FILTER (rule_mismatch) AS n_mismatch,
    count(*) FILTER (rule_upcode) AS n_upcode,
    count(*) FILTER (rule_liability) AS n_liability
FROM scored_claims
WHERE prf_physn_npi_1 IS NOT NULL
GROUP BY ALL
HAVING 10 * count_if(rule_count > 0) > 9 * count(*)
