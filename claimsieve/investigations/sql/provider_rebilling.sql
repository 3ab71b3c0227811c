-- uses: distinct_messages
WITH versions AS (
    SELECT
        *,
        lead(is_void) OVER history AS next_void,
        lead(hcpcs_cd_1) OVER history AS next_procedure,
        lead(line_nch_pmt_amt_1::DECIMAL(28, 2)) OVER history - line_nch_pmt_amt_1 AS change
    FROM distinct_messages
    WHERE clm_id IS NOT NULL
    WINDOW history AS (PARTITION BY clm_id ORDER BY sent_at, msg_id)
)
SELECT
    prf_physn_npi_1,
    count(*) AS submissions,
    count(*) FILTER (next_void) AS voided,
    count(*) FILTER (NOT next_void) AS replaced,
    count(*) FILTER (NOT next_void AND next_procedure IS DISTINCT FROM hcpcs_cd_1) AS recoded,
    count(*) FILTER (NOT next_void AND change > 0) AS raised,
    ifnull(sum(change) FILTER (NOT next_void), 0)::DECIMAL(28, 2) AS net_change
FROM versions
WHERE NOT is_void AND prf_physn_npi_1 IS NOT NULL
GROUP BY prf_physn_npi_1
