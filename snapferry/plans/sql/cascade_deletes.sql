WITH people AS (
    SELECT user_id FROM tgt_user EXCEPT SELECT user_id FROM src_user
), devices AS (
    SELECT unit_id FROM tgt_controller EXCEPT SELECT unit_id FROM src_controller
)
SELECT 'tgt_user' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'stale' AS cause FROM people
UNION ALL SELECT 'tgt_controller', CAST(unit_id AS VARCHAR), 'stale' FROM devices
UNION ALL SELECT 'tgt_company', CAST(company_id AS VARCHAR), 'user' FROM tgt_company WHERE manager_id IN (FROM people)
UNION ALL SELECT 'tgt_identity', id, 'user' FROM tgt_identity WHERE user_id IN (FROM people)
UNION ALL SELECT 'tgt_mfa_factor', id, 'user' FROM tgt_mfa_factor WHERE user_id IN (FROM people)
UNION ALL
SELECT 'tgt_assignment', CAST(id AS VARCHAR), if(user_id IN (FROM people), 'user', 'unit')
FROM tgt_assignment
WHERE user_id IN (FROM people) OR unit_id IN (FROM devices)
