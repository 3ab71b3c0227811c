-- uses: loaded_records
SELECT file_name, line_no, COLUMNS('_mons$|_num$|^sp_|^clm_id$|_npi_1$')
FROM (SELECT * EXCLUDE (sp_state_code) FROM loaded_records)
