-- uses: dated_claims, hidden_overlaps
-- A claim that no earlier claim overlaps opens an episode.
SELECT
    bene_id, icd9_dgns_cd_1,
    min(clm_from_dt) AS episode_start,
    max(clm_thru_dt) AS episode_end,
    count(*) AS claims,
    count(DISTINCT prf_physn_npi_1) AS providers,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid
FROM (
    SELECT *, count(*) FILTER (n_overlaps IS NULL) OVER (ORDER BY place) AS episode
    FROM dated_claims LEFT JOIN hidden_overlaps USING (clm_id)
)
GROUP BY bene_id, icd9_dgns_cd_1, episode
