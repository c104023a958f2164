WITH steps AS (
    SELECT poll_no, lag(poll_no) OVER (ORDER BY poll_no) AS previous,
           lag(max(polled_at)) OVER (ORDER BY poll_no) AS cursor_time
    FROM poll_controller
    GROUP BY poll_no
    QUALIFY previous IS NOT NULL
), devices AS (
    SELECT DISTINCT poll_no AS seen_in, unit_id, date_last_update,
           struct_pack(*COLUMNS(* EXCLUDE (poll_no, polled_at, date_last_update))) AS content
    FROM poll_controller
)
SELECT poll_no, unit_id,
       CASE WHEN b.seen_in IS NULL THEN 'insert' WHEN a.seen_in IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       cursor_time, a.date_last_update
FROM (FROM steps JOIN devices ON seen_in = poll_no) a
FULL JOIN (FROM steps JOIN devices ON seen_in = previous) b USING (poll_no, cursor_time, unit_id)
WHERE a.content IS DISTINCT FROM b.content AND (a.date_last_update > cursor_time) IS NOT TRUE
