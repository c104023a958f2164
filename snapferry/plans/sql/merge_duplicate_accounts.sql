-- uses: white_space
WITH heirs AS (
    SELECT user_id AS old_user_id, first_value(user_id) OVER (
        PARTITION BY email_key ORDER BY t.activated DESC, coalesce(user_type_id = 24, false) DESC, user_id DESC
    ) AS kept_user_id
    FROM (SELECT *, trim(lower(email), (FROM white_space)) AS email_key FROM tgt_user) t
    LEFT JOIN src_user USING (user_id)
    WHERE email_key <> ''
), naming(table_name, row_key, old_user_id) AS (
    SELECT 'tgt_user', user_id::VARCHAR, user_id FROM tgt_user
    UNION ALL SELECT 'tgt_company', company_id, manager_id FROM tgt_company
    UNION ALL SELECT 'tgt_controller', unit_id, owner_id FROM tgt_controller
    UNION ALL SELECT 'tgt_identity', id, user_id FROM tgt_identity
    UNION ALL SELECT 'tgt_mfa_factor', id, user_id FROM tgt_mfa_factor
), grants AS (
    SELECT *, bool_or(old_user_id <> kept_user_id) OVER pair AND id < max(id) OVER pair AS goes
    FROM tgt_assignment JOIN heirs ON user_id = old_user_id
    WINDOW pair AS (PARTITION BY kept_user_id, unit_id)
)
SELECT table_name, row_key, if(table_name = 'tgt_user', 'deleted', 'moved') AS action, old_user_id, kept_user_id
FROM naming JOIN heirs USING (old_user_id)
WHERE old_user_id <> kept_user_id
UNION ALL
SELECT 'tgt_assignment', id, if(goes, 'deleted', 'moved'), old_user_id, kept_user_id
FROM grants
WHERE goes OR old_user_id <> kept_user_id
