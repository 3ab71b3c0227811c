-- uses: scored_claims
SELECT clm_id, (resid_ratio - bounds.low) / bounds.width AS s_resid FROM scored_claims
