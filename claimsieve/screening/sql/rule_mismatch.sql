-- uses: flagged_claims
SELECT clm_id, rule_mismatch FROM flagged_claims
