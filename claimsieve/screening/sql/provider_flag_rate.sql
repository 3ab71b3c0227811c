-- uses: rated_providers
SELECT prf_physn_npi_1, flag_rate FROM rated_providers
