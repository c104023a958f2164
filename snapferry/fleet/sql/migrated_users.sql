-- The users that the migration offers; `bad` ones break a value rule.
-- uses: accounts
SELECT *,
       (company_id IS NULL OR length(rtrim(email, ' ')) > 100 OR length(rtrim(mobile, ' ')) > 50
        OR length(rtrim(name, ' ')) > 100 OR length(rtrim(password_hash, ' ')) > 255
        OR length(rtrim(avatar, ' ')) > 255) IS TRUE AS bad
FROM (
    SELECT user_id, company_id, email, coalesce(activated = 1, false) AS email_verified,
           coalesce(nullif(mobile, ''), '0000000000') AS mobile,
           coalesce(is_phone_verified = 1, false) AS mobile_verified, display_name AS name,
           coalesce(password_hash, '') AS password_hash, nullif(logo, '') AS avatar, roles, managed_company_ids,
           coalesce(activated = 1, false) AS activated, coalesce(requires_two_factor_auth, false) AS mfa_enabled,
           CAST([] AS VARCHAR[]) AS linked_providers, last_login_time,
           date_created AS created_at, last_update_date AS updated_at
    FROM accounts
    WHERE email IS NOT NULL
)
