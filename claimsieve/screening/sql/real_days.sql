-- Every date text of the history and the feed that names a real day.
SELECT date_text, try_strptime(date_text, '%Y%m%d')::DATE AS day
FROM (
    SELECT unnest([bene_birth_dt, bene_death_dt, clm_from_dt, clm_thru_dt]) AS date_text
    FROM claims_raw
    UNION
    SELECT unnest([bene_birth_dt, clm_from_dt, clm_thru_dt]) FROM claim_feed
)
WHERE regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001'
