-- uses: screened_claims
SELECT
    sp_state_code,
    date_trunc('month', clm_from_dt)::DATE AS claim_month,
    count(*) AS claims,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(*) FILTER (rule_count > 0) AS flagged,
    flagged / claims AS flag_rate,
    count(*) FILTER (is_priority) AS priority,
    priority / claims AS priority_rate
FROM screened_claims
GROUP BY sp_state_code, claim_month
