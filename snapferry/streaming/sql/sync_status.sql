-- uses: attempts
WITH ended AS (
    SELECT poll_no, started_at, count(*) FILTER (failed_table IS NULL) OVER (ORDER BY poll_no) AS sync_count,
           if(failed_table IS NULL, NULL, poll_no) AS error_poll, failed_table
    FROM attempts
)
SELECT poll_no, false AS is_running, started_at AS last_sync_time, sync_count, error_poll AS last_error_poll,
       failed_table AS last_error_table
FROM ended
UNION ALL
SELECT poll_no, true, started_at, lag(sync_count, 1, 0) OVER polls, lag(error_poll) OVER polls,
       lag(failed_table) OVER polls
FROM ended
WINDOW polls AS (ORDER BY poll_no)
