-- uses: claim_features, claim_labels, provider_pairs
WITH RECURSIVE links AS (
    SELECT * FROM provider_pairs WHERE shared_patients >= 2 AND 20 * shared_patients >= all_patients
), reached(provider, hops, nearest_confirmed) USING KEY (provider) AS (
    SELECT prf_physn_npi_1, 0, prf_physn_npi_1
    FROM claim_features JOIN claim_labels USING (clm_id)
    WHERE label AND prf_physn_npi_1 IS NOT NULL
    GROUP BY prf_physn_npi_1
    HAVING count(*) >= 3
    UNION ALL
    SELECT provider_b, min(hops) + 1, min(nearest_confirmed)
    FROM reached JOIN links ON provider_a = provider
    WHERE provider_b NOT IN (SELECT provider FROM recurring.reached)
    GROUP BY provider_b
)
SELECT DISTINCT prf_physn_npi_1, hops, nearest_confirmed
FROM claim_features LEFT JOIN reached ON provider = prf_physn_npi_1
WHERE prf_physn_npi_1 IS NOT NULL
