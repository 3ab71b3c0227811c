-- uses: claims_clean
SELECT clm_id, prf_physn_npi_1, provider_median, provider_p95 FROM claims_clean
