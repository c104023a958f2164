WITH departed AS (
    SELECT user_id FROM tgt_user ANTI JOIN src_user USING (user_id)
), rows(table_name, row_key, user_id, updated_at) AS (
    SELECT 'tgt_user', CAST(user_id AS VARCHAR), user_id, updated_at FROM tgt_user
    UNION ALL SELECT 'tgt_assignment', CAST(id AS VARCHAR), user_id, updated_at FROM tgt_assignment
    UNION ALL SELECT 'tgt_identity', id, user_id, NULL FROM tgt_identity
    UNION ALL SELECT 'tgt_mfa_factor', id, user_id, updated_at FROM tgt_mfa_factor
)
FROM rows ANTI JOIN departed USING (user_id)
UNION ALL
SELECT 'tgt_company', CAST(company_id AS VARCHAR), manager_id, updated_at FROM tgt_company
UNION ALL
SELECT 'tgt_controller', CAST(unit_id AS VARCHAR), if(user_id IS NULL, owner_id, NULL),
       if(user_id IS NULL, date_last_updated, TIMESTAMP '2025-07-01 00:00:00')
FROM tgt_controller LEFT JOIN departed ON user_id = owner_id
