-- uses: scoped_providers
SELECT
    p.prf_physn_npi_1, p.scope::INT AS claim_year, p.claims_cnt, p.flag_rate, p.risk_score,
    earlier.risk_score AS risk_score_before
FROM scoped_providers p
LEFT JOIN scoped_providers earlier
    ON earlier.prf_physn_npi_1 = p.prf_physn_npi_1 AND earlier.scope = nullif(p.scope - 1, 0)
WHERE p.scope > 0
