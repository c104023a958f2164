-- uses: attempts, polled_grants
WITH kept AS (
    SELECT poll_no, user_id FROM polled_users WHERE dropped_as IS NULL
), stored_before AS (
    SELECT poll_no, user_id FROM tgt_user JOIN attempts ON committed_before IS NULL
    UNION ALL
    SELECT attempts.poll_no, user_id FROM kept JOIN attempts ON committed_before = kept.poll_no
), deleted AS (
    FROM stored_before EXCEPT FROM kept
), findings AS (
    SELECT poll_no, format('{}.{}: {} ({} rows)', table_name, column_name, rule, count(*)) AS finding
    FROM poll_violations
    GROUP BY poll_no, table_name, column_name, rule
), grants AS (
    SELECT *, user_reason IS NOT NULL OR unit_reason IS NOT NULL AS skipped FROM polled_grants
)
SELECT poll_no, started_at, if(failed_table IS NULL, 'ok', 'failed') AS status, failed_table,
       (SELECT string_agg(finding, '; ' ORDER BY finding) FROM findings p WHERE p.poll_no = a.poll_no) AS error_message,
       (SELECT count(email) FROM polled_users p WHERE p.poll_no = a.poll_no) AS users_read,
       (SELECT count(*) FROM kept p WHERE p.poll_no = a.poll_no) AS users_kept,
       (SELECT count(*) FROM deleted p WHERE p.poll_no = a.poll_no AND failed_table IS NULL) AS users_deleted,
       (SELECT count(DISTINCT unit_id) FROM poll_controller p WHERE p.poll_no = a.poll_no) AS controllers_read,
       (SELECT count(*) FROM grants p WHERE p.poll_no = a.poll_no) AS grants_read,
       (SELECT count(*) FROM grants p WHERE p.poll_no = a.poll_no AND skipped) AS grants_skipped,
       (SELECT count(DISTINCT (user_id, unit_id)) FROM grants p WHERE p.poll_no = a.poll_no
           AND NOT skipped) AS grants_kept
FROM attempts a
