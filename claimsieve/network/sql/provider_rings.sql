-- uses: claim_features, provider_pairs
WITH RECURSIVE links AS (
    SELECT * FROM provider_pairs WHERE shared_patients >= 5 AND 10 * shared_patients >= 3 * all_patients
), reachable AS (
    SELECT provider_a AS origin, provider_a AS provider FROM links
    UNION
    SELECT origin, provider_b FROM reachable JOIN links ON provider_a = provider
), members AS (
    SELECT provider AS prf_physn_npi_1, min(origin) AS ring_id FROM reachable GROUP BY ALL
)
SELECT * FROM members
JOIN (
    SELECT
        ring_id,
        count(DISTINCT prf_physn_npi_1) AS ring_size,
        count(DISTINCT bene_id) AS ring_patients,
        ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS ring_paid
    FROM members JOIN claim_features USING (prf_physn_npi_1)
    GROUP BY ring_id
) USING (ring_id)
