-- uses: raw_columns
SELECT
    column_name,
    (SELECT count(*) FROM claims_raw) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    min(TRY_CAST(cell AS DECIMAL(28, 2))) FILTER (NOT is_text) AS min_value,
    max(TRY_CAST(cell AS DECIMAL(28, 2))) FILTER (NOT is_text) AS max_value,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM raw_columns
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM claims_raw) ON * INTO NAME column_name VALUE cell
) USING (column_name)
GROUP BY column_name
