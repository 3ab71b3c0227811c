-- uses: classified_lines
-- One row per field of an accepted record, with what it would load as in each kind of column.
SELECT
    file_name, line_no, header_position, delivered,
    if(list_position(names, names[header_position]) = header_position, names[header_position], NULL)
        AS column_name,
    -- Spellings of a missing value.
    if(delivered IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, delivered)
        AS field_text,
    if(regexp_full_match(delivered, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
        TRY_CAST(trim(delivered) AS DECIMAL(38, 18)), NULL) AS number,
    CASE
        WHEN regexp_matches(column_name, '^(medreimb|benres|pppymt)_|_amt_1$')
            THEN TRY_CAST(round(number, 2) AS DECIMAL(18, 2))::VARCHAR
        WHEN column_name IN ('clm_id', 'prf_physn_npi_1')
            THEN if(number % 1 = 0, TRY_CAST(number AS BIGINT), NULL)::VARCHAR
        WHEN regexp_matches(column_name, '^sp_|_mons$|_num$') AND column_name <> 'sp_state_code'
            THEN if(number % 1 = 0, TRY_CAST(number AS INT), NULL)::VARCHAR
        ELSE field_text
    END AS loaded
FROM (
    SELECT file_name, line_no, names, unnest(fields) AS delivered,
        generate_subscripts(fields, 1)::INT AS header_position
    FROM classified_lines
    WHERE outcome = 'accepted'
)
