-- uses: accounts
SELECT m.*,
       CASE WHEN a.user_id IS NULL THEN 'not_in_source'
            WHEN email_key IS NULL THEN 'no_email' ELSE 'duplicate' END AS reason,
       winner_id AS survivor_id
FROM (
    SELECT 'identity' AS kind, id, user_id, provider AS method_name FROM tgt_identity
    UNION ALL SELECT 'factor', id, user_id, factor_type FROM tgt_mfa_factor
) m
LEFT JOIN accounts a ON a.user_id = m.user_id
WHERE winner_id IS DISTINCT FROM m.user_id
