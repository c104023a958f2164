WITH polls AS (
    SELECT poll_no, lead(poll_no) OVER (ORDER BY poll_no) AS next_poll FROM poll_assignment GROUP BY poll_no
), present AS (
    SELECT DISTINCT * EXCLUDE (polled_at) FROM poll_assignment
), previous AS (
    SELECT present.* REPLACE (next_poll AS poll_no) FROM present JOIN polls ON polls.poll_no = present.poll_no
    WHERE next_poll IS NOT NULL
)
SELECT poll_no, seq_key, change_kind, user_id, unit_id, access_level, send_sms_alarm, send_email_alarm
FROM (
    SELECT *, 'insert' AS change_kind FROM present ANTI JOIN previous USING (poll_no, seq_key)
    UNION ALL SELECT *, 'delete' FROM previous ANTI JOIN present USING (poll_no, seq_key)
    UNION ALL SELECT *, 'update' FROM (FROM present EXCEPT FROM previous) SEMI JOIN previous USING (poll_no, seq_key)
)
