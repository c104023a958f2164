-- uses: kept_grants
SELECT table_name, source_rows, source_rows - usable AS skipped, usable - kept AS duplicates, kept
FROM (
    SELECT 'src_user' AS table_name, count(*) AS source_rows, count(email_key) AS usable,
           (SELECT count(*) FROM survivors) AS kept
    FROM accounts
    UNION ALL
    SELECT 'src_controller', count(*), count(*), count(*) FROM src_controller
    UNION ALL
    SELECT 'src_assignment', count(*),
           count(*) FILTER (user_id IN (SELECT user_id FROM survivors)
               AND unit_id IN (SELECT unit_id FROM src_controller)),
           (SELECT count(*) FROM kept_grants)
    FROM src_assignment
)
