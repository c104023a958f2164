SELECT 'src_user' AS table_name, user_id AS row_key, 'email' AS column_name FROM src_user WHERE email IS NULL
UNION ALL SELECT 'src_user', user_id, 'company_id' FROM src_user WHERE company_id IS NULL
UNION ALL SELECT 'src_user', user_id, 'password_hash' FROM src_user WHERE password_hash IS NULL
UNION ALL SELECT 'src_user', user_id, 'user_name' FROM src_user WHERE user_name IS NULL AND production = 1
UNION ALL SELECT 'src_controller', unit_id, 'sim_card_no' FROM src_controller WHERE sim_card_no IS NULL
UNION ALL SELECT 'src_controller', unit_id, 'system_id' FROM src_controller WHERE system_id IS NULL
UNION ALL SELECT 'src_assignment', seq_key, 'user_id' FROM src_assignment WHERE user_id IS NULL
UNION ALL SELECT 'src_assignment', seq_key, 'unit_id' FROM src_assignment WHERE unit_id IS NULL
