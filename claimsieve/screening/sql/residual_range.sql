-- uses: claim_residuals
SELECT min(resid_ratio) AS low, nullif(max(resid_ratio) - low, 0) AS width FROM claim_residuals
