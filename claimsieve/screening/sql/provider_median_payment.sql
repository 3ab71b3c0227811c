-- uses: rated_providers
SELECT prf_physn_npi_1, median_payment FROM rated_providers
