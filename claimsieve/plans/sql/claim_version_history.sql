-- uses: distinct_messages
SELECT
    msg_id, clm_id,
    (row_number() OVER versions)::INT AS version_no,
    sent_at AS valid_from,
    lead(sent_at) OVER versions AS valid_to,
    is_void,
    valid_to IS NULL AND NOT is_void AS is_current,
    payment,
    (payment::DECIMAL(19, 2) - lag(payment) OVER versions)::DECIMAL(19, 2) AS payment_change
FROM (SELECT *, if(is_void, NULL, line_nch_pmt_amt_1) AS payment FROM distinct_messages)
WHERE clm_id IS NOT NULL
WINDOW versions AS (PARTITION BY clm_id ORDER BY sent_at, msg_id)
