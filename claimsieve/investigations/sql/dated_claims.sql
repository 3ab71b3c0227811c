-- uses: claim_features
SELECT *, row_number() OVER (ORDER BY bene_id, icd9_dgns_cd_1, clm_from_dt, clm_thru_dt, clm_id) AS place
FROM claim_features
WHERE bene_id IS NOT NULL AND icd9_dgns_cd_1 IS NOT NULL AND clm_from_dt <= clm_thru_dt
