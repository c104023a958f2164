-- uses: polled_grants
SELECT poll_no, seq_key, user_id, unit_id, user_reason, unit_reason
FROM polled_grants
WHERE user_reason IS NOT NULL OR unit_reason IS NOT NULL
