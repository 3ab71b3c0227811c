-- uses: claim_features
-- Interpolated in whole numbers: the 95th percentile lies at 19/20 of the sorted list.
SELECT
    prf_physn_npi_1,
    (sorted[last // 2 + 1] + sorted[(last + 1) // 2 + 1]) / 200 AS provider_median,
    (sorted[19 * last // 20 + 1] * (20 - 19 * last % 20)
        + sorted[(19 * last + 19) // 20 + 1] * (19 * last % 20)) / 2000 AS provider_p95
FROM (
    SELECT prf_physn_npi_1, list(cents::HUGEINT ORDER BY cents) AS sorted, count(*) - 1 AS last
    FROM claim_features
    WHERE prf_physn_npi_1 IS NOT NULL AND cents IS NOT NULL
    GROUP BY ALL
)
