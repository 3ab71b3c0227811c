-- uses: flagged_claims
SELECT clm_id, COLUMNS('^rule_') FROM flagged_claims
