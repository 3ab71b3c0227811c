-- uses: claim_features
SELECT clm_id, total_reimb FROM claim_features
