-- uses: rated_providers
SELECT prf_physn_npi_1, claims_cnt::BIGINT AS claims_cnt FROM rated_providers
