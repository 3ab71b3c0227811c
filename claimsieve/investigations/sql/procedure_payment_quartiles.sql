-- uses: flagged_claims
SELECT
    hcpcs_cd_1,
    count(cents) AS n_payments,
    q1_cents / 100 AS q1,
    q3_cents / 100 AS q3,
    fence_cents / 100 AS fence,
    count(*) FILTER (rule_upcode) AS n_above
FROM flagged_claims
WHERE q1_cents IS NOT NULL
GROUP BY ALL
