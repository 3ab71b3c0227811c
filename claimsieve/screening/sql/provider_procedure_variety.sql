-- uses: rated_providers
SELECT prf_physn_npi_1, unique_hcpcs_cnt FROM rated_providers
