-- uses: claim_residuals
SELECT clm_id, resid_ratio FROM claim_residuals
