-- uses: single_claims, winning_messages, real_days
WITH claims AS (
    SELECT
        c.*,
        year(age(f.day, b.day)) AS years,
        if(t.day > f.day, t.day - f.day, 0) AS days,
        line_nch_pmt_amt_1 AS paid
    FROM (
        SELECT *, false AS is_recent FROM single_claims
        UNION ALL BY NAME
        SELECT *, true AS is_recent FROM winning_messages WHERE NOT is_void
    ) c
    LEFT JOIN real_days b ON b.date_text = c.bene_birth_dt
    LEFT JOIN real_days f ON f.date_text = c.clm_from_dt
    LEFT JOIN real_days t ON t.date_text = c.clm_thru_dt
), counts AS (
    SELECT
        feature,
        ifnull(band, '(none)') AS value,
        count(*) FILTER (NOT is_recent) + 0.5::DOUBLE AS n_history,
        count(*) FILTER (is_recent) + 0.5::DOUBLE AS n_recent
    FROM (
        SELECT
            is_recent,
            CASE WHEN paid >= 1000 THEN '1000_plus' WHEN paid >= 250 THEN 'under_1000'
                WHEN paid >= 100 THEN 'under_250' WHEN paid >= 25 THEN 'under_100'
                WHEN paid > 0 THEN 'under_25' WHEN paid <= 0 THEN 'unpaid' END AS payment,
            hcpcs_cd_1 AS procedure,
            sp_state_code AS state,
            CASE WHEN years >= 85 THEN '85_plus' WHEN years >= 75 THEN '75_84'
                WHEN years >= 65 THEN '65_74' WHEN years < 65 THEN 'under_65' END AS age,
            CASE WHEN days > 366 THEN 'longer' WHEN days > 31 THEN 'year' WHEN days > 7 THEN 'month'
                WHEN days > 0 THEN 'week' ELSE 'day' END AS stay,
            ifnull(plan_cvrg_mos_num, bene_hi_cvrage_tot_mons)::VARCHAR AS coverage
        FROM claims
    ) UNPIVOT INCLUDE NULLS (band FOR feature IN (* EXCLUDE (is_recent)))
    GROUP BY ALL
), shares AS (
    SELECT
        feature, value,
        n_history / sum(n_history) OVER (PARTITION BY feature) AS p,
        n_recent / sum(n_recent) OVER (PARTITION BY feature) AS q,
        (q - p) * ln(q / p) AS shift
    FROM counts
)
SELECT
    feature,
    count(*) AS n_values,
    sum(shift) AS stability_index,
    last(value ORDER BY shift, value) AS most_shifted_value,
    last(p ORDER BY shift, value) AS history_share,
    last(q ORDER BY shift, value) AS recent_share
FROM shares
GROUP BY feature
