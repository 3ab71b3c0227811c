-- uses: claim_features
SELECT
    prf_physn_npi_1,
    count(*) AS claims,
    sum(line_nch_pmt_amt_1)::DECIMAL(28, 2) AS actual_paid,
    sum(peer_cents) / 100 AS expected_paid,
    actual_paid / expected_paid AS paid_ratio
FROM (
    SELECT
        *,
        avg(cents) OVER (
            PARTITION BY hcpcs_cd_1 ORDER BY prf_physn_npi_1
            RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS peer_cents
    FROM claim_features
    WHERE prf_physn_npi_1 IS NOT NULL AND hcpcs_cd_1 IS NOT NULL AND cents > 0
)
WHERE peer_cents IS NOT NULL
GROUP BY prf_physn_npi_1
