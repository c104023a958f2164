-- uses: poll_violations, polled_grants, polled_keys
WITH announced AS (
    UNPIVOT (SELECT poll_no, max(polled_at) AS polled_at, sum(user_rows) AS poll_user,
                    sum(controller_rows) AS poll_controller, sum(assignment_rows) AS poll_assignment
             FROM sync_notice GROUP BY poll_no)
    ON poll_user, poll_controller, poll_assignment INTO NAME table_name VALUE promised
), judged AS (
    SELECT poll_no, polled_at, CAST(sum(greatest(promised - coalesce(landed, 0), 0)) AS BIGINT) AS rows_missing
    FROM announced
    LEFT JOIN (SELECT table_name, poll_no, count(DISTINCT row_key) AS landed FROM polled_keys GROUP BY ALL)
        USING (table_name, poll_no)
    GROUP BY poll_no, polled_at
), ended AS (
    SELECT *, CASE WHEN rows_missing > 0 THEN 'timed_out'
                   WHEN poll_no IN (SELECT poll_no FROM poll_violations) THEN 'failed' ELSE 'ok' END AS status
    FROM judged
), turns AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER so_far AS sync_count,
           max(poll_no) FILTER (status = 'ok') OVER so_far AS applied,
           lag(if(status = 'ok', NULL, poll_no)) OVER so_far AS error_before
    FROM ended WINDOW so_far AS (ORDER BY poll_no)
), kept AS (
    FROM polled_users JOIN ended USING (poll_no) WHERE status = 'ok' AND dropped_as IS NULL
), never_deleted AS (
    SELECT t.poll_no, user_id FROM turns t JOIN kept ON kept.poll_no <= t.poll_no
    GROUP BY t.poll_no, user_id, sync_count HAVING count(*) = sync_count
), logins AS (
    SELECT 'identity' AS kind, user_id FROM tgt_identity UNION ALL SELECT 'factor', user_id FROM tgt_mfa_factor
), stored(applied, kind, updated_at) AS (
    SELECT NULL, 'grant', updated_at FROM tgt_assignment
    UNION ALL SELECT NULL, 'user', NULL FROM tgt_user
    UNION ALL SELECT NULL, 'unit', NULL FROM tgt_controller
    UNION ALL SELECT NULL, kind, NULL FROM logins
    UNION ALL SELECT poll_no, 'user', NULL FROM kept
    UNION ALL SELECT poll_no, 'unit', NULL FROM poll_controller GROUP BY poll_no, unit_id
    UNION ALL SELECT poll_no, kind, NULL FROM logins JOIN never_deleted USING (user_id)
    UNION ALL
    SELECT poll_no, 'grant', max(ended.polled_at) FROM polled_grants JOIN ended USING (poll_no)
    WHERE user_reason IS NULL AND unit_reason IS NULL GROUP BY poll_no, user_id, unit_id
), counted AS (
    SELECT t.poll_no, count(*) FILTER (kind = 'user') AS user_count, count(*) FILTER (kind = 'unit') AS unit_count,
           count(*) FILTER (kind = 'grant') AS grant_count, count(*) FILTER (kind = 'identity') AS identity_count,
           count(*) FILTER (kind = 'factor') AS factor_count, max(updated_at) AS grants_updated_at
    FROM turns t LEFT JOIN stored ON stored.applied IS NOT DISTINCT FROM t.applied
    GROUP BY t.poll_no
)
FROM (
    SELECT poll_no, 'ended' AS phase, status, rows_missing, polled_at AS last_sync_time, sync_count,
           if(status = 'ok', NULL, poll_no) AS last_error_poll
    FROM turns
    UNION ALL
    SELECT poll_no, 'waiting', NULL, rows_missing, polled_at, sync_count, error_before
    FROM turns WHERE status = 'timed_out'
) JOIN counted USING (poll_no)
