-- uses: single_claims, rule_flags, claim_labels
WITH missed AS (
    SELECT * FROM single_claims JOIN rule_flags USING (clm_id) LEFT JOIN claim_labels USING (clm_id)
    WHERE rule_count = 0
),
qualifying AS (
    SELECT
        prf_physn_npi_1, hcpcs_cd_1, icd9_dgns_cd_1, sp_state_code, line_prcsg_ind_cd_1,
        count(*) AS claims,
        count(label) AS labelled,
        count(*) FILTER (label) AS confirmed,
        confirmed / labelled AS hit_rate,
        confirmed / labelled / (SELECT avg(label::INT) FROM missed) AS lift,
        ifnull(sum(line_nch_pmt_amt_1) FILTER (label IS NULL), 0)::DECIMAL(28, 2) AS unlabelled_paid,
        list_distinct([
            'n' || prf_physn_npi_1, 'h' || hcpcs_cd_1, 'd' || icd9_dgns_cd_1,
            's' || sp_state_code, 'p' || line_prcsg_ind_cd_1
        ]) AS given,
        5 - bit_count(
            grouping(prf_physn_npi_1, hcpcs_cd_1, icd9_dgns_cd_1, sp_state_code, line_prcsg_ind_cd_1)
        ) AS n_grouped
    FROM missed
    GROUP BY CUBE (prf_physn_npi_1, hcpcs_cd_1, icd9_dgns_cd_1, sp_state_code, line_prcsg_ind_cd_1)
    HAVING n_grouped BETWEEN 1 AND 3 AND len(given) = n_grouped AND confirmed >= 3
        AND confirmed * (SELECT count(label) FROM missed)
            >= 2 * labelled * (SELECT count(*) FROM missed WHERE label)
)
SELECT * EXCLUDE (given, n_grouped)
FROM qualifying q
WHERE NOT EXISTS (FROM qualifying g WHERE g.n_grouped < q.n_grouped AND list_has_all(q.given, g.given))
