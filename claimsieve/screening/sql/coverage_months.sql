-- uses: claim_features
SELECT clm_id, coverage_mos FROM claim_features
