-- uses: claim_features
WITH RECURSIVE passes AS (
    SELECT hcpcs_cd_1, 0 AS round_no, NULL::DOUBLE AS fence_cents, list(cents) AS remaining
    FROM claim_features
    WHERE hcpcs_cd_1 IS NOT NULL AND cents IS NOT NULL
    GROUP BY hcpcs_cd_1
    UNION ALL
    SELECT hcpcs_cd_1, round_no + 1, fence, [c FOR c IN remaining IF c <= fence]
    FROM (
        SELECT
            *,
            list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
            list_aggregate(remaining, 'quantile_cont', 0.75) AS q3,
            4 * q3 - 3 * q1 AS fence
        FROM passes
    )
    WHERE q3 > q1 AND list_max(remaining) > fence
)
SELECT
    clm_id, hcpcs_cd_1, line_nch_pmt_amt_1,
    min(round_no) AS round_no,
    arg_min(fence_cents, round_no) / 100 AS fence
FROM claim_features JOIN passes USING (hcpcs_cd_1)
WHERE cents > fence_cents
GROUP BY ALL
