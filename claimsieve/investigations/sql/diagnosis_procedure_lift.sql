-- uses: claim_features
SELECT
    icd9_dgns_cd_1, hcpcs_cd_1, claims,
    by_chance / n AS expected_claims,
    claims / expected_claims AS lift,
    5 * claims * n < by_chance AS is_mismatch,
    total_paid
FROM (
    SELECT
        icd9_dgns_cd_1, hcpcs_cd_1,
        count(*) AS claims,
        ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
        sum(count(*)) OVER () AS n,
        sum(count(*)) OVER (PARTITION BY icd9_dgns_cd_1)
            * sum(count(*)) OVER (PARTITION BY hcpcs_cd_1) AS by_chance
    FROM claim_features
    WHERE icd9_dgns_cd_1 IS NOT NULL AND hcpcs_cd_1 IS NOT NULL
    GROUP BY icd9_dgns_cd_1, hcpcs_cd_1
)
