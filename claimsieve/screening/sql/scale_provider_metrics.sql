-- uses: rated_providers
SELECT prf_physn_npi_1, s_median, s_flagrate FROM rated_providers
