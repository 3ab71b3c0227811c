-- uses: rated_providers
SELECT
    prf_physn_npi_1, claims_cnt, median_payment, flag_rate, unique_hcpcs_cnt, risk_score
FROM rated_providers
