-- uses: mapped_grants
SELECT user_id, unit_id, count(*) + 1 AS row_count, kept.id AS kept_id, kept.permission AS kept_permission,
       bool_or(other.permission <> kept.permission) AS permission_conflict,
       bool_or(other.send_sms_alarm AND NOT kept.send_sms_alarm) AS sms_lost,
       bool_or(other.send_email_alarm AND NOT kept.send_email_alarm) AS email_lost
FROM (FROM mapped_grants QUALIFY id = max(id) OVER (PARTITION BY user_id, unit_id)) kept
JOIN mapped_grants other USING (user_id, unit_id)
WHERE other.id <> kept.id
GROUP BY user_id, unit_id, kept.id, kept.permission
