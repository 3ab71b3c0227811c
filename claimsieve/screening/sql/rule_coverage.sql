-- uses: flagged_claims
SELECT clm_id, rule_cov FROM flagged_claims
