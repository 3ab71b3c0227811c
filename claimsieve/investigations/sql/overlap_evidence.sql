-- uses: flagged_claims
SELECT
    clm_id, clm_from_dt,
    previous.id AS prev_clm_id,
    previous.thru AS prev_thru,
    (previous.thru - clm_from_dt)::INT AS days_before_end,
    (previous.provider = prf_physn_npi_1) IS TRUE AS same_provider,
    (previous.code = hcpcs_cd_1) IS TRUE AS same_procedure
FROM flagged_claims
WHERE rule_dup
