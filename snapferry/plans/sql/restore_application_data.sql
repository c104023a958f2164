-- uses: migrated_users
WITH rebuilt AS (
    FROM migrated_users WHERE NOT bad QUALIFY user_id = max(user_id) OVER (PARTITION BY email)
), restored AS (
    SELECT user_id, true AS in_backup,
           r.email_verified IS DISTINCT FROM t.email_verified OR r.mobile_verified IS DISTINCT FROM t.mobile_verified
               OR r.avatar IS DISTINCT FROM t.avatar OR r.mfa_enabled IS DISTINCT FROM t.mfa_enabled
               OR r.linked_providers IS DISTINCT FROM t.linked_providers AS changed,
           t.email_verified, t.mobile_verified, t.avatar, t.mfa_enabled, t.linked_providers,
           if(changed, TIMESTAMP '2025-07-01 00:00:00', r.updated_at) AS updated_at
    FROM rebuilt r JOIN tgt_user t USING (user_id)
    UNION ALL
    SELECT user_id, false, false, email_verified, mobile_verified, avatar, mfa_enabled, linked_providers, updated_at
    FROM rebuilt ANTI JOIN tgt_user USING (user_id)
)
SELECT *, (SELECT count(*) FROM tgt_identity i WHERE i.user_id = restored.user_id) AS identity_count,
       (SELECT count(*) FROM tgt_mfa_factor f WHERE f.user_id = restored.user_id) AS factor_count
FROM restored
