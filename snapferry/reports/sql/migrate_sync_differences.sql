-- uses: kept_grants
SELECT 'src_user' AS table_name, user_id AS row_key, 'dropped' AS difference
FROM accounts
WHERE email IS NOT NULL AND winner_id IS DISTINCT FROM user_id
UNION ALL SELECT 'src_user', user_id, 'mobile' FROM survivors WHERE mobile <> ''
    AND trim(mobile, (FROM white_space)) = ''
UNION ALL SELECT 'src_user', user_id, 'password_hash' FROM survivors WHERE password_hash IS NULL
UNION ALL
SELECT 'src_controller', unit_id, 'owner_id'
FROM src_controller
WHERE acc_manager_id <> 0 AND acc_manager_id NOT IN (SELECT user_id FROM survivors)
UNION ALL
SELECT 'src_controller', unit_id, 'company_id'
FROM src_controller JOIN src_user ON user_id = acc_manager_id
WHERE company_id <> 0 AND company_id NOT IN (SELECT company_id FROM tgt_company)
UNION ALL SELECT 'src_assignment', seq_key, 'dropped' FROM src_assignment
WHERE seq_key NOT IN (SELECT id FROM kept_grants)
UNION ALL SELECT 'src_assignment', id, 'send_email_alarm' FROM kept_grants WHERE send_email_alarm
