-- uses: screened_claims
SELECT
    attribute, group_value,
    count(*) AS claims,
    avg((rule_count > 0)::INT) AS flag_rate,
    avg(is_priority::INT) AS priority_rate,
    avg(is_priority::INT) / (SELECT avg(is_priority::INT) FROM screened_claims) AS priority_ratio
FROM (
    SELECT
        rule_count, is_priority, sex, race,
        CASE WHEN age >= 85 THEN '85_plus' WHEN age >= 75 THEN '75_84' WHEN age >= 65 THEN '65_74'
            WHEN age < 65 THEN 'under_65' END AS age,
        if(COLUMNS('^sp_.*') = 1, 'present', 'absent') AS '\0'
    FROM (SELECT * EXCLUDE (sp_state_code) FROM screened_claims)
) UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (* EXCLUDE (rule_count, is_priority)))
GROUP BY ALL
