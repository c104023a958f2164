SELECT company_id, manager_id
FROM tgt_company
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT user_id FROM tgt_user)
