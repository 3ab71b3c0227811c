-- uses: claim_features
SELECT clm_id, pt_liability FROM claim_features
