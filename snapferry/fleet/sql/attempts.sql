-- Every poll with its time, the table for which its sync is refused, and the last committed poll before it.
-- uses: polled_keys, poll_violations
SELECT *,
       max(poll_no) FILTER (failed_table IS NULL) OVER (
           ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS committed_before
FROM (SELECT poll_no, max(polled_at) AS started_at FROM polled_keys GROUP BY poll_no)
LEFT JOIN (SELECT poll_no, max(table_name) AS failed_table FROM poll_violations GROUP BY poll_no) USING (poll_no)
