-- uses: migration_steps, sync_commits, kept_grants
WITH loaded AS (
    SELECT step_name FROM migration_steps WHERE status = 'committed'
), migrated AS (
    FROM migrated_users WHERE 'users' IN (FROM loaded)
), people AS (
    FROM migrated WHERE NOT (FROM sync_commits)
    UNION ALL
    SELECT s.* REPLACE (
        coalesce(m.email_verified, false) AS email_verified, coalesce(m.mobile_verified, false) AS mobile_verified,
        m.avatar AS avatar, coalesce(m.mfa_enabled, false) AS mfa_enabled, [] AS linked_providers,
        if(m.user_id IS NULL, coalesce(a.date_created, TIMESTAMP '2025-07-01'), m.created_at) AS created_at,
        coalesce(if(m.user_id IS NULL, coalesce(a.last_update_date, a.date_created), NULL),
                 TIMESTAMP '2025-07-01') AS updated_at)
    FROM synced_users s
    JOIN src_user a ON a.user_id = s.user_id
    LEFT JOIN migrated m ON m.user_id = s.user_id
    WHERE (FROM sync_commits)
), devices AS (
    SELECT owner_id FROM migrated_controllers WHERE (FROM sync_commits) OR 'controllers' IN (FROM loaded)
), grants AS (
    SELECT user_id FROM kept_grants WHERE (FROM sync_commits)
    UNION ALL
    SELECT user_id FROM src_assignment WHERE NOT (FROM sync_commits) AND 'assignments' IN (FROM loaded)
)
SELECT user_id, company_id, roles, managed_company_ids, mobile, mobile_verified, email, email_verified, name, avatar,
       activated, mfa_enabled, linked_providers, last_login_time, created_at, updated_at,
       (SELECT count(*) FROM devices WHERE owner_id = people.user_id) AS owned_units,
       (SELECT count(*) FROM grants WHERE grants.user_id = people.user_id) AS grant_count
FROM people
