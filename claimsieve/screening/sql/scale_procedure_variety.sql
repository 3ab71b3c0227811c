-- uses: rated_providers
SELECT prf_physn_npi_1, s_unique FROM rated_providers
