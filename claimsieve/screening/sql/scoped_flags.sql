-- uses: scoped_claims, scoped_fences
SELECT
    *,
    (clm_from_dt <= previous.thru) IS TRUE AS rule_dup,
    (coverage_mos > 0) IS NOT TRUE AS rule_cov,
    regexp_full_match(hcpcs_cd_1, '(?s)[Dd][Ii][Aa].*|90935|90937|90945|90947') IS TRUE
        AND chronic_ckd IS DISTINCT FROM 1 AS rule_mismatch,
    (cents > fence_cents) IS TRUE AS rule_upcode,
    (cents <> 0 AND pt_liability::DECIMAL(30, 2) * 10000 * sign(cents)
        NOT BETWEEN 2 * abs(cents::HUGEINT) AND 50 * abs(cents::HUGEINT)) IS TRUE AS rule_liability,
    list_sum([rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability]::INT[])::INT
        AS rule_count
FROM (
    SELECT
        *,
        lag({id: clm_id, thru: clm_thru_dt, provider: prf_physn_npi_1, code: hcpcs_cd_1}) OVER (
            PARTITION BY scope, bene_id, icd9_dgns_cd_1
            ORDER BY clm_from_dt NULLS LAST, clm_thru_dt NULLS LAST, clm_id
        ) AS previous
    FROM scoped_claims
)
LEFT JOIN scoped_fences USING (scope, hcpcs_cd_1)
