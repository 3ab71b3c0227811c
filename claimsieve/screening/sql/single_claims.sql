-- The raw rows whose claim id is present and occurs once.
SELECT * FROM claims_raw
WHERE clm_id IN (SELECT clm_id FROM claims_raw GROUP BY clm_id HAVING count(*) = 1)
