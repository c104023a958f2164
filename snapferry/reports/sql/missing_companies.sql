SELECT company_id, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (u.activated = 1) AS active_users, count(unit_id) AS unit_count,
       company_id IN (SELECT company_id FROM tgt_company) AS hand_kept
FROM src_user u
LEFT JOIN src_controller ON acc_manager_id = user_id
WHERE company_id <> 0
GROUP BY company_id
HAVING count(*) FILTER (production = 1) = 0
