-- uses: flagged_claims, provider_payment_percentiles
SELECT
    *,
    CASE
        WHEN provider_p95 <> 0 AND line_nch_pmt_amt_1 > provider_p95
            THEN (line_nch_pmt_amt_1 - provider_p95) / provider_p95
        WHEN provider_p95 <> 0 THEN 0
    END AS resid_ratio
FROM flagged_claims LEFT JOIN provider_payment_percentiles USING (prf_physn_npi_1)
