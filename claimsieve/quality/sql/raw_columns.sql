-- The names of the raw columns, and which of them hold text.
SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE SELECT * FROM claims_raw)
