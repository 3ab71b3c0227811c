SELECT * FROM claims_raw WHERE clm_id IS NOT NULL
