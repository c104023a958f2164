-- The user table after a sync; `bad` rows break a value rule.
-- uses: survivors
SELECT *,
       (company_id IS NULL OR password_hash IS NULL OR length(rtrim(email, ' ')) > 100
           OR length(rtrim(mobile, ' ')) > 50
        OR length(rtrim(name, ' ')) > 100 OR length(rtrim(password_hash, ' ')) > 255) IS TRUE AS bad
FROM (
    SELECT user_id, s.company_id, s.email,
           if(t.user_id IS NULL, false, t.email_verified) AS email_verified,
           if(trim(s.mobile, (FROM white_space)) <> '', s.mobile, '0000000000') AS mobile,
           if(t.user_id IS NULL, false, t.mobile_verified) AS mobile_verified,
           s.display_name AS name, s.password_hash, t.avatar, s.roles, s.managed_company_ids,
           coalesce(s.activated = 1, false) AS activated, coalesce(t.mfa_enabled, false) AS mfa_enabled,
           coalesce(t.linked_providers, []) AS linked_providers, s.last_login_time,
           if(t.user_id IS NULL, coalesce(s.date_created, TIMESTAMP '2025-07-01'), t.created_at) AS created_at,
           coalesce(if(t.user_id IS NULL, coalesce(s.last_update_date, s.date_created), NULL),
                    TIMESTAMP '2025-07-01') AS updated_at
    FROM survivors s
    LEFT JOIN tgt_user t USING (user_id)
)
