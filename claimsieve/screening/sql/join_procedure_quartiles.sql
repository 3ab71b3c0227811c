-- uses: flagged_claims
SELECT clm_id, hcpcs_cd_1, q1_cents / 100 AS q1, q3_cents / 100 AS q3, fence_cents / 100 AS fence
FROM flagged_claims
