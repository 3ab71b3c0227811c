-- uses: raw_columns, classified_lines, delivered_fields
SELECT
    column_name,
    (SELECT count(*) FROM classified_lines WHERE outcome = 'accepted') - count(delivered) AS n_absent,
    count(delivered) - count(field_text) AS n_missing,
    count(loaded) AS n_converted,
    count(field_text) - count(loaded) AS n_junk
FROM raw_columns LEFT JOIN delivered_fields USING (column_name)
WHERE NOT is_text
GROUP BY column_name
