-- uses: single_claims, distinct_messages
WITH sent AS (SELECT * FROM distinct_messages WHERE NOT is_void AND clm_id IS NOT NULL),
billed AS (
    SELECT clm_id, prf_physn_npi_1, line_nch_pmt_amt_1
    FROM (FROM single_claims UNION ALL BY NAME FROM sent)
    QUALIFY row_number() OVER (PARTITION BY clm_id ORDER BY sent_at NULLS FIRST, msg_id) = 1
),
labels_then AS (
    SELECT m.msg_id, b.line_nch_pmt_amt_1 AS paid, last(is_fraud ORDER BY reviewed_at, review_id) AS label
    FROM sent m
    JOIN billed b USING (prf_physn_npi_1)
    JOIN claim_reviews r ON r.clm_id = b.clm_id AND reviewed_at < sent_at AND is_fraud IS NOT NULL
    GROUP BY m.msg_id, b.clm_id, paid
)
SELECT
    msg_id, clm_id, prf_physn_npi_1, sent_at,
    count(label) AS labelled,
    count(*) FILTER (label) AS confirmed,
    ifnull(sum(paid) FILTER (label), 0)::DECIMAL(28, 2) AS confirmed_paid,
    confirmed >= 3 AND 4 * confirmed >= labelled AS is_held
FROM sent LEFT JOIN labels_then USING (msg_id)
GROUP BY msg_id, clm_id, prf_physn_npi_1, sent_at
