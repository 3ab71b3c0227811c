-- uses: provider_pairs
SELECT * EXCLUDE (all_patients), shared_patients / all_patients AS jaccard
FROM provider_pairs
WHERE provider_a < provider_b AND shared_patients >= 5
