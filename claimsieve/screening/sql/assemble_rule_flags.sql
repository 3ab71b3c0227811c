-- uses: flagged_claims
SELECT clm_id, rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability FROM flagged_claims
