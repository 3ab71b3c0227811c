-- uses: screened_claims, claim_labels
SELECT
    rule_count, is_priority,
    count(*) AS claims,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(label) AS labelled,
    count(*) FILTER (label) AS confirmed,
    claims * avg(label::INT) AS estimated_frauds,
    claims * avg(loss) AS estimated_loss,
    sqrt(claims * (claims - labelled) * var_samp(loss) / labelled) AS loss_standard_error
FROM (
    SELECT *, label::INT * ifnull(line_nch_pmt_amt_1, 0)::DOUBLE AS loss
    FROM screened_claims LEFT JOIN claim_labels USING (clm_id)
)
GROUP BY rule_count, is_priority
