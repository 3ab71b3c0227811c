-- uses: flagged_claims
SELECT clm_id, rule_count FROM flagged_claims
