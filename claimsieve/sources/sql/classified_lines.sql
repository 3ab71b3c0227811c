-- uses: split_lines
SELECT
    *,
    CASE
        WHEN is_header THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN fields IS NULL OR len(fields) > len(names) THEN 'rejected'
        ELSE 'accepted'
    END AS outcome
FROM split_lines
JOIN (SELECT file_name, [lower(name) FOR name IN fields] AS names FROM split_lines WHERE is_header)
    USING (file_name)
