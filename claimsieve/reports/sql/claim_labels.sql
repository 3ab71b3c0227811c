SELECT clm_id, last(is_fraud ORDER BY reviewed_at, review_id) AS label
FROM claim_reviews
WHERE is_fraud IS NOT NULL
GROUP BY clm_id
