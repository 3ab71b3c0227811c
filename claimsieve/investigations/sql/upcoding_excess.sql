-- uses: flagged_claims
SELECT
    prf_physn_npi_1, hcpcs_cd_1,
    count(cents) AS claims,
    count(*) FILTER (rule_upcode) AS upcoded,
    (sum(line_nch_pmt_amt_1) FILTER (rule_upcode))::DECIMAL(28, 2) AS upcoded_paid,
    sum(cents - fence_cents) FILTER (rule_upcode) / 100 AS excess_paid
FROM flagged_claims
WHERE prf_physn_npi_1 IS NOT NULL
GROUP BY ALL
HAVING bool_or(rule_upcode)
