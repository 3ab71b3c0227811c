-- uses: screened_claims, claim_labels
WITH judged AS (
    SELECT *, rule_count > 0 AS any_rule FROM screened_claims LEFT JOIN claim_labels USING (clm_id)
), selections AS (
    SELECT * FROM (
        UNPIVOT judged
        ON rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability, any_rule, is_priority
        INTO NAME selector VALUE is_selected
    )
    WHERE is_selected
)
SELECT
    selector,
    count(clm_id) AS selected,
    count(label) AS labelled,
    count(*) FILTER (label) AS confirmed,
    ifnull(sum(if(label, line_nch_pmt_amt_1, NULL)), 0)::DECIMAL(28, 2) AS confirmed_paid,
    confirmed / nullif(labelled, 0) AS hit_rate,
    confirmed / (SELECT nullif(count(*), 0) FROM judged WHERE label) AS recall
FROM (
    VALUES ('rule_dup'), ('rule_cov'), ('rule_mismatch'), ('rule_upcode'), ('rule_liability'),
        ('any_rule'), ('is_priority')
) selectors(selector)
LEFT JOIN selections USING (selector)
GROUP BY selector
