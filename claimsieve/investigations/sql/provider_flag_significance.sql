-- uses: flagged_claims
WITH counts AS (
    SELECT *, sum(k) OVER () / sum(n) OVER () AS rate
    FROM (
        SELECT prf_physn_npi_1, count(*) AS n, count(*) FILTER (rule_count > 0) AS k
        FROM flagged_claims
        WHERE prf_physn_npi_1 IS NOT NULL
        GROUP BY 1
    )
),
tests AS (
    SELECT *, if(k = 0 OR rate = 1, 1, least(1, greatest(1e-15, list_sum([
        exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln(rate) + (n - i) * ln(1 - rate))
        FOR i IN range(k, n + 1)
    ])))) AS p_value
    FROM counts
)
SELECT
    prf_physn_npi_1, n AS claims, k AS flagged, n * rate AS expected_flagged, p_value,
    min(p_value * m / place) OVER (ORDER BY place DESC) AS q_value,
    q_value <= 0.05 AS is_significant
FROM (SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS m FROM tests)
