-- uses: winning_messages
SELECT *, NULL::BIGINT AS msg_id FROM claims_raw ANTI JOIN winning_messages USING (clm_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, received_at, is_void) FROM winning_messages WHERE NOT is_void
