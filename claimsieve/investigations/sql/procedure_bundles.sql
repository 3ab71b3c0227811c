-- uses: claim_features
-- Lists the frequent subsets of every visit; a set that is not frequent has no frequent superset.
WITH RECURSIVE billed AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY bene_id, prf_physn_npi_1, clm_from_dt) AS visit, hcpcs_cd_1
    FROM claim_features
    WHERE COLUMNS(['bene_id', 'prf_physn_npi_1', 'clm_from_dt', 'hcpcs_cd_1']) IS NOT NULL
), subsets AS (
    SELECT visit, [hcpcs_cd_1] AS codes, max(visit) OVER () AS all_visits FROM billed
    UNION ALL
    SELECT visit, list_append(codes, hcpcs_cd_1), all_visits
    FROM subsets JOIN billed USING (visit)
    WHERE hcpcs_cd_1 > codes[-1]
    QUALIFY 10000 * count(*) OVER (PARTITION BY codes, hcpcs_cd_1) >= greatest(30000, all_visits)
)
SELECT
    array_to_string(codes, '|') AS bundle,
    len(codes)::INT AS bundle_size,
    count(*) AS visits,
    count(*) / all_visits AS support
FROM subsets
WHERE len(codes) > 1
GROUP BY codes, all_visits
