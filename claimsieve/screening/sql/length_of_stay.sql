-- uses: claim_features
SELECT clm_id, los_days FROM claim_features
