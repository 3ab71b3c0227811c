-- uses: flagged_claims
SELECT clm_id, previous.thru AS prev_thru FROM flagged_claims
