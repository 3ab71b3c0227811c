-- uses: loaded_records
SELECT file_name, line_no, COLUMNS('^(?:medreimb|benres|pppymt)_|_amt_1$') FROM loaded_records
