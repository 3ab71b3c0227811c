-- uses: scoped_claims
-- In cents, where quarters are exact in floating point.
SELECT
    scope, hcpcs_cd_1,
    quantile_cont(cents, 0.25) AS q1_cents,
    quantile_cont(cents, 0.75) AS q3_cents,
    if(q3_cents > q1_cents, 4 * q3_cents - 3 * q1_cents, NULL) AS fence_cents
FROM scoped_claims
WHERE hcpcs_cd_1 IS NOT NULL AND cents IS NOT NULL
GROUP BY scope, hcpcs_cd_1
