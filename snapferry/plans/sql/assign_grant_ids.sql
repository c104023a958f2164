SELECT (SELECT coalesce(max(id), 0) FROM tgt_assignment) + row_number() OVER (ORDER BY user_id, unit_id) AS id,
       user_id, unit_id, CAST(50 AS SMALLINT) AS permission, false AS send_sms_alarm, false AS send_email_alarm,
       TIMESTAMP '2025-07-01' AS created_at, TIMESTAMP '2025-07-01' AS updated_at
FROM (SELECT user_id, unit_id FROM src_assignment EXCEPT SELECT user_id, unit_id FROM tgt_assignment)
WHERE user_id IN (SELECT user_id FROM tgt_user) AND unit_id IN (SELECT unit_id FROM tgt_controller)
