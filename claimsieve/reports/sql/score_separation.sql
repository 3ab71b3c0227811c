-- uses: scored_claims, claim_labels
WITH signals AS (
    SELECT signal, round(value, 9) AS value, label FROM (
        UNPIVOT (SELECT * FROM scored_claims JOIN claim_labels USING (clm_id))
        ON anomaly_score, s_resid, s_rules, s_prisk
        INTO NAME signal VALUE value
    )
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM signals
    WINDOW rising AS (PARTITION BY signal ORDER BY value)
)
SELECT
    signal,
    count(*) FILTER (label) AS confirmed,
    count(*) FILTER (NOT label) AS cleared,
    (avg(mid_rank) FILTER (label) - (confirmed + 1) / 2) / nullif(cleared, 0) AS area_under_curve
FROM ranked
GROUP BY signal
