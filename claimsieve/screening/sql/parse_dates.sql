-- uses: claim_features
SELECT clm_id, birth_date, death_date, clm_from_dt, clm_thru_dt FROM claim_features
