-- uses: claim_features
SELECT clm_id, age FROM claim_features
