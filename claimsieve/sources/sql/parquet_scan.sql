SELECT * FROM claims_raw
