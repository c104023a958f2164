-- uses: synced_users
SELECT user_id, action, if(action = 'update', differing, []) AS changed_columns,
       list_sort(list_distinct([r FOR r IN new_roles IF NOT list_contains(old_roles, r)])) AS roles_gained,
       list_sort(list_distinct([r FOR r IN old_roles IF NOT list_contains(new_roles, r)])) AS roles_lost
FROM (
    SELECT user_id, coalesce(b.roles, []) AS old_roles, coalesce(a.roles, []) AS new_roles,
           CASE WHEN b.user_id IS NULL THEN 'insert' WHEN a.user_id IS NULL THEN 'delete' ELSE 'update' END AS action,
           [c FOR c IN [
               if(a.activated IS DISTINCT FROM b.activated, 'activated', NULL),
               if(a.company_id IS DISTINCT FROM b.company_id, 'company_id', NULL),
               if(a.email IS DISTINCT FROM b.email, 'email', NULL),
               if(a.last_login_time IS DISTINCT FROM b.last_login_time, 'last_login_time', NULL),
               if(a.managed_company_ids IS DISTINCT FROM b.managed_company_ids, 'managed_company_ids', NULL),
               if(a.mobile IS DISTINCT FROM b.mobile, 'mobile', NULL),
               if(a.name IS DISTINCT FROM b.name, 'name', NULL),
               if(a.password_hash IS DISTINCT FROM b.password_hash, 'password_hash', NULL),
               if(a.roles IS DISTINCT FROM b.roles, 'roles', NULL)] IF c IS NOT NULL] AS differing
    FROM tgt_user b FULL JOIN synced_users a USING (user_id)
)
WHERE action <> 'update' OR len(differing) > 0
