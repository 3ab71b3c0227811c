-- uses: flagged_claims
SELECT clm_id, rule_dup FROM flagged_claims
