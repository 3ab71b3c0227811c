-- uses: rated_providers
SELECT prf_physn_npi_1, risk_score FROM rated_providers
