-- uses: flagged_claims
SELECT clm_id, rule_upcode FROM flagged_claims
