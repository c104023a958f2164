-- uses: attempts, polled_grants
WITH applied AS (
    FROM attempts WHERE failed_table IS NULL
), kept AS (
    FROM polled_grants JOIN applied USING (poll_no)
    WHERE user_reason IS NULL AND unit_reason IS NULL
    QUALIFY seq_key = max(seq_key) OVER (PARTITION BY poll_no, user_id, unit_id)
), stored_before AS (
    SELECT poll_no, id AS seq_key, user_id, unit_id FROM tgt_assignment JOIN applied ON committed_before IS NULL
    UNION ALL
    SELECT applied.poll_no, seq_key, user_id, unit_id FROM kept JOIN applied ON applied.committed_before = kept.poll_no
), not_cascaded AS (
    FROM stored_before
    SEMI JOIN (FROM polled_users WHERE dropped_as IS NULL) USING (poll_no, user_id)
    SEMI JOIN poll_controller USING (poll_no, unit_id)
), inserts AS (
    SELECT seq_key, arg_max(started_at, poll_no) AS inserted_at
    FROM kept ANTI JOIN not_cascaded USING (poll_no, seq_key)
    GROUP BY seq_key
)
SELECT seq_key AS id, user_id, display_name AS user_name, email AS user_email, unit_id, system_id, sim_card_no,
       CAST(if(access_level = 0, 0, 50) AS SMALLINT) AS permission,
       coalesce(send_sms_alarm = 1, false) AS send_sms_alarm,
       coalesce(send_email_alarm IN ('1', 'true'), false) AS send_email_alarm,
       coalesce(inserted_at, (SELECT created_at FROM tgt_assignment WHERE tgt_assignment.id = seq_key)) AS created_at,
       started_at AS updated_at
FROM kept
JOIN polled_users USING (poll_no, user_id)
JOIN (SELECT DISTINCT poll_no, unit_id, system_id, sim_card_no FROM poll_controller) USING (poll_no, unit_id)
LEFT JOIN inserts USING (seq_key)
WHERE poll_no = (SELECT max(poll_no) FROM applied)
UNION ALL
SELECT id, user_id, name, email, unit_id, system_id, sim_card_no, permission, send_sms_alarm, send_email_alarm,
       g.created_at, g.updated_at
FROM tgt_assignment g JOIN tgt_user USING (user_id) JOIN tgt_controller USING (unit_id)
WHERE NOT EXISTS (FROM applied)
