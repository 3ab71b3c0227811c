-- uses: loaded_records
SELECT * FROM loaded_records QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 5
