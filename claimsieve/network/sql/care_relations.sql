-- uses: claim_features
SELECT provider, bene_id, count(*) OVER (PARTITION BY provider) AS patients
FROM (SELECT DISTINCT prf_physn_npi_1 AS provider, bene_id FROM claim_features)
WHERE provider IS NOT NULL AND bene_id IS NOT NULL
