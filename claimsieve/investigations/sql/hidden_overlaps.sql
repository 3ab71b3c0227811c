-- uses: dated_claims
SELECT
    later.clm_id,
    count(*) AS n_overlaps,
    arg_min(earlier.clm_id, earlier.place) AS first_clm_id,
    max(earlier.clm_thru_dt) AS latest_thru,
    NOT bool_or(earlier.place = later.place - 1) AS is_hidden
FROM dated_claims later JOIN dated_claims earlier USING (bene_id, icd9_dgns_cd_1)
WHERE earlier.place < later.place AND earlier.clm_thru_dt >= later.clm_from_dt
GROUP BY later.clm_id
