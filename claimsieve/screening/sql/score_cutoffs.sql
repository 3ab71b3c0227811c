-- uses: scored_claims
SELECT permille, low + (high - low) * (place % 1000 / 1000) AS p_cut
FROM (
    SELECT
        permille,
        permille * (len(sorted) - 1) AS place,
        sorted[place // 1000 + 1] AS low,
        sorted[(place + 999) // 1000 + 1] AS high
    FROM (
        SELECT list(anomaly_score ORDER BY anomaly_score) AS sorted,
            unnest([900, 950, 990, 995, 999]) AS permille
        FROM scored_claims
    )
)
