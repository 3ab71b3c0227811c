-- uses: scoped_flags
WITH profiles AS (
    SELECT
        scope, prf_physn_npi_1,
        count(*)::INT AS claims_cnt,
        median(cents) / 100 AS median_payment,
        count_if(rule_count > 0) / count(*) AS flag_rate,
        count(DISTINCT hcpcs_cd_1)::INT AS unique_hcpcs_cnt,
        [median_payment, flag_rate, unique_hcpcs_cnt] AS x
    FROM scoped_flags
    WHERE prf_physn_npi_1 IS NOT NULL
    GROUP BY scope, prf_physn_npi_1
), bounds AS (
    SELECT scope, [min(x[1]), min(x[2]), min(x[3])] AS lo, [max(x[1]), max(x[2]), max(x[3])] AS hi
    FROM profiles
    GROUP BY scope
)
SELECT
    profiles.* EXCLUDE (x),
    if(hi[1] > lo[1], (x[1] - lo[1]) / (hi[1] - lo[1]), NULL) AS s_median,
    if(hi[2] > lo[2], (x[2] - lo[2]) / (hi[2] - lo[2]), NULL) AS s_flagrate,
    if(hi[3] > lo[3], (x[3] - lo[3]) / (hi[3] - lo[3]), NULL) AS s_unique_fractional,
    floor(s_unique_fractional)::INT AS s_unique,
    40 * ifnull(s_median, 0) + 40 * ifnull(s_flagrate, 0) AS risk_without_variety,
    risk_without_variety + 20 * ifnull(s_unique, 0) AS risk_score
FROM profiles JOIN bounds USING (scope)
