-- uses: kept_grants, stored_grants
SELECT id, action, user_id, unit_id, if(action IN ('update', 'reinsert'), differing, []) AS changed_columns
FROM (
    SELECT id, coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.unit_id, b.unit_id) AS unit_id,
           CASE WHEN b.id IS NULL THEN 'insert'
                WHEN a.id IS NULL THEN if(is_cascaded, 'cascade', 'stale')
                ELSE if(is_cascaded, 'reinsert', 'update') END AS action,
           [c FOR c IN [
               if(a.permission IS DISTINCT FROM b.permission, 'permission', NULL),
               if(a.send_email_alarm IS DISTINCT FROM b.send_email_alarm, 'send_email_alarm', NULL),
               if(a.send_sms_alarm IS DISTINCT FROM b.send_sms_alarm, 'send_sms_alarm', NULL),
               if(a.unit_id IS DISTINCT FROM b.unit_id, 'unit_id', NULL),
               if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL)] IF c IS NOT NULL] AS differing
    FROM stored_grants b FULL JOIN kept_grants a USING (id)
)
WHERE action <> 'update' OR len(differing) > 0
