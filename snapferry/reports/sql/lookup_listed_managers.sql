SELECT unit_id, acc_manager_id, system_id, site_location, u.user_id IS NOT NULL AS in_source,
       email, user_name, company_id, u.activated
FROM src_controller
LEFT JOIN src_user u ON u.user_id = acc_manager_id
WHERE acc_manager_id <> 0 AND acc_manager_id NOT IN (SELECT user_id FROM tgt_user)
