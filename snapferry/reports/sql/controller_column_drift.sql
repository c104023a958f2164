-- uses: synced_controllers
SELECT *, (filled + cleared + replaced) / nullif(compared, 0) AS drift_share
FROM (
    SELECT column_name, count(b) AS compared,
           count(*) FILTER ((b ->> column_name) IS NULL AND (a ->> column_name) IS NOT NULL) AS filled,
           count(*) FILTER ((b ->> column_name) IS NOT NULL AND (a ->> column_name) IS NULL) AS cleared,
           count(*) FILTER ((b ->> column_name) <> (a ->> column_name)) AS replaced
    FROM (DESCRIBE tgt_controller)
    LEFT JOIN (
        SELECT to_json(t) AS b, to_json(s) AS a FROM tgt_controller t JOIN synced_controllers s ON s.unit_id = t.unit_id
    ) ON true
    WHERE column_name NOT IN ('unit_id', 'date_created', 'date_last_updated')
    GROUP BY column_name
)
