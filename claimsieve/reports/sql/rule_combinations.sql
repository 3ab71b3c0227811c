-- uses: screened_claims
SELECT
    rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability,
    count(*) AS claims,
    count(*) / (SELECT count(*) FROM screened_claims) AS claim_share,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(DISTINCT prf_physn_npi_1) AS providers,
    avg(anomaly_score) AS mean_score,
    count(*) FILTER (is_priority) AS priority
FROM screened_claims
GROUP BY ALL
