-- uses: care_relations
-- Every pair of providers with a patient in common, in both directions.
SELECT
    a.provider AS provider_a, b.provider AS provider_b, count(*) AS shared_patients,
    a.patients AS patients_a, b.patients AS patients_b,
    patients_a + patients_b - shared_patients AS all_patients
FROM care_relations a JOIN care_relations b USING (bene_id)
WHERE a.provider <> b.provider
GROUP BY provider_a, provider_b, patients_a, patients_b
