-- uses: polled_keys
WITH seen AS (
    SELECT DISTINCT table_name, poll_no, row_key FROM polled_keys
), polls AS (
    SELECT poll_no, lag(poll_no) OVER (ORDER BY poll_no) AS previous FROM seen GROUP BY poll_no
), counted AS (
    SELECT table_name, poll_no,
           (SELECT count(*) FROM seen s WHERE s.table_name = p.table_name AND s.poll_no = p.poll_no) AS key_count,
           (SELECT count(*) FROM seen s WHERE s.table_name = p.table_name AND s.poll_no = previous) AS previous_keys,
           (SELECT count(*) FROM seen s JOIN seen earlier USING (table_name, row_key)
            WHERE s.table_name = p.table_name AND s.poll_no = p.poll_no AND earlier.poll_no = previous) AS stayed
    FROM (SELECT *, unnest(['poll_user', 'poll_controller', 'poll_assignment']) AS table_name FROM polls) p
)
SELECT * EXCLUDE (stayed), key_count - stayed AS added_keys, previous_keys - stayed AS vanished_keys,
       vanished_keys / nullif(previous_keys, 0) AS vanished_share,
       key_count = 0 OR 10 * vanished_keys > previous_keys AS alarm
FROM counted
