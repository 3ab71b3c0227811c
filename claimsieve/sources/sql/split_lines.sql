-- Each delivered line with its unquoted fields, which are null if a quote is never closed.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    if(
        regexp_full_match(line_text || ',', '(("([^"]|"")*")?([^",][^,]*)?,)+'),
        [
            replace(pair[1], '""', '"') || pair[2]
            FOR pair IN [
                [regexp_extract(field, '^"((?:[^"]|"")*)"', 1), regexp_replace(field, '^"([^"]|"")*"', '')]
                FOR field IN regexp_extract_all(line_text || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1)
            ]
        ],
        NULL
    ) AS fields
FROM claim_file_lines
