-- uses: polled_keys
SELECT table_name, poll_no, max(polled_at) AS polled_at, count(*) AS rows_received,
       count(DISTINCT row_key) AS rows_landed, min(row_key) AS min_key, max(row_key) AS max_key
FROM polled_keys
GROUP BY table_name, poll_no
