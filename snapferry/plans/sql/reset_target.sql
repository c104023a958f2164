WITH joined AS (
    SELECT u.activated AND c.activated AS active
    FROM tgt_assignment JOIN tgt_user u USING (user_id) JOIN tgt_controller c USING (unit_id)
), objects(object_name, kind, column_count, rows_before) AS (
    SELECT 'tgt_user', 'table', 17, count(*) FROM tgt_user
    UNION ALL SELECT 'tgt_company', 'table', 11, count(*) FROM tgt_company
    UNION ALL SELECT 'tgt_controller', 'table', 20, count(*) FROM tgt_controller
    UNION ALL SELECT 'tgt_assignment', 'table', 8, count(*) FROM tgt_assignment
    UNION ALL SELECT 'tgt_identity', 'table', 8, count(*) FROM tgt_identity
    UNION ALL SELECT 'tgt_mfa_factor', 'table', 9, count(*) FROM tgt_mfa_factor
    UNION ALL SELECT 'user_full_info', 'view', 16, count(*) FROM tgt_user
    UNION ALL SELECT 'controller_user_permissions', 'view', 12, count(*) FROM joined
    UNION ALL SELECT 'user_controllers', 'view', 9, count(*) FROM joined WHERE active
)
SELECT *, CAST(0 AS BIGINT) AS rows_after FROM objects
