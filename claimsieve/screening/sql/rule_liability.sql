-- uses: flagged_claims
SELECT clm_id, rule_liability FROM flagged_claims
