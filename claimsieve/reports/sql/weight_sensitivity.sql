-- uses: screened_claims
WITH rescored AS (
    SELECT
        is_priority,
        unnest(['default', 'no_residual', 'no_rules', 'no_provider']) AS scenario,
        round(unnest([
            anomaly_score,
            s_rules * 0.35 + s_prisk * 0.15,
            s_resid * 0.5 + s_prisk * 0.15,
            s_resid * 0.5 + s_rules * 0.35
        ]), 12) AS score
    FROM screened_claims
), neighbours AS (
    SELECT
        scenario,
        99 * (count(*) - 1) AS place,
        list(score ORDER BY score)[place // 100 + 1] AS low,
        list(score ORDER BY score)[(place + 99) // 100 + 1] AS high,
        low + (high - low) * (place % 100 / 100) AS p_cut
    FROM rescored
    GROUP BY scenario
)
SELECT
    scenario, p_cut,
    count(*) FILTER (score >= p_cut) AS priority,
    count(*) FILTER (score >= p_cut AND is_priority) AS kept,
    count(*) FILTER (score >= p_cut AND NOT is_priority) AS gained,
    count(*) FILTER (score < p_cut AND is_priority) AS lost
FROM rescored JOIN neighbours USING (scenario)
GROUP BY ALL
