-- uses: classified_lines
SELECT file_name, generate_subscripts(names, 1)::INT AS header_position, unnest(names) AS column_name
FROM classified_lines
WHERE is_header
