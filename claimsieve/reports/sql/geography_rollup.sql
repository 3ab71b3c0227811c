-- uses: screened_claims
SELECT
    CASE grouping(sp_state_code, bene_county_cd) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all'
        END AS geo_level,
    sp_state_code, bene_county_cd,
    count(*) AS claims,
    count(DISTINCT bene_id) AS beneficiaries,
    count(DISTINCT prf_physn_npi_1) AS providers,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(*) FILTER (rule_count > 0) AS flagged,
    count(*) FILTER (is_priority) AS priority
FROM screened_claims
GROUP BY ROLLUP (sp_state_code, bene_county_cd)
HAVING count(*) > 0
