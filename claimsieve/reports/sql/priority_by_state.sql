-- uses: screened_claims
WITH cutoffs AS (
    SELECT
        sp_state_code AS state,
        99 * (count(*) - 1) AS place,
        list(anomaly_score ORDER BY anomaly_score)[place // 100 + 1] AS low,
        list(anomaly_score ORDER BY anomaly_score)[(place + 99) // 100 + 1] AS high,
        low + (high - low) * (place % 100 / 100) AS state_cut
    FROM screened_claims
    GROUP BY state
)
SELECT
    clm_id, sp_state_code, anomaly_score, state_cut,
    anomaly_score >= state_cut AS is_state_priority, is_priority
FROM screened_claims JOIN cutoffs ON state IS NOT DISTINCT FROM sp_state_code
WHERE anomaly_score >= state_cut OR is_priority
