SELECT * FROM claim_feed
WHERE clm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clm_id ORDER BY sent_at DESC, msg_id DESC) = 1
