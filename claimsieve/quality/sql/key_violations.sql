SELECT
    clm_id,
    count(*) AS n_rows,
    count(DISTINCT whole_row) AS n_versions,
    CASE WHEN clm_id IS NULL THEN 'null_key' WHEN n_versions = 1 THEN 'copies' ELSE 'conflict' END
        AS violation
FROM claims_raw whole_row
GROUP BY clm_id
HAVING clm_id IS NULL OR count(*) > 1
