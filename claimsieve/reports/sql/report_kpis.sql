-- uses: screened_claims
SELECT
    count(*) AS claims,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(*) FILTER (rule_count > 0) AS flagged,
    flagged / nullif(claims, 0) AS flag_rate,
    count(*) FILTER (is_priority) AS priority,
    priority / nullif(claims, 0) AS priority_rate
FROM screened_claims
