-- uses: claims_clean
SELECT clm_id, amt_to_p95_ratio FROM claims_clean
