-- uses: single_claims, real_days
SELECT
    c.* REPLACE (f.day AS clm_from_dt, t.day AS clm_thru_dt),
    desynpuf_id AS bene_id,
    bene_sex_ident_cd AS sex,
    bene_race_cd AS race,
    sp_chrnkidn AS chronic_ckd,
    b.day AS birth_date,
    d.day AS death_date,
    year(age(f.day, b.day))::INT AS age,
    if(t.day > f.day, t.day - f.day, 0)::INT AS los_days,
    ifnull(plan_cvrg_mos_num, bene_hi_cvrage_tot_mons) AS coverage_mos,
    list_sum([line_bene_ptb_ddctbl_amt_1, line_coinsrnc_amt_1, 0])::DECIMAL(18, 2) AS pt_liability,
    list_any_value([medreimb_car, medreimb_op, medreimb_ip]) AS total_reimb,
    (line_nch_pmt_amt_1::DECIMAL(28, 2) * 100)::BIGINT AS cents
FROM single_claims c
LEFT JOIN real_days b ON b.date_text = c.bene_birth_dt
LEFT JOIN real_days d ON d.date_text = c.bene_death_dt
LEFT JOIN real_days f ON f.date_text = c.clm_from_dt
LEFT JOIN real_days t ON t.date_text = c.clm_thru_dt
