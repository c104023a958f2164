-- uses: kept_grants, synced_controllers
WITH present(table_name, company_id, row_key) AS (
    SELECT 'tgt_user', company_id, user_id FROM tgt_user
    UNION ALL SELECT 'tgt_controller', company_id, unit_id FROM tgt_controller
    UNION ALL SELECT 'tgt_assignment', company_id, id FROM tgt_assignment LEFT JOIN tgt_controller USING (unit_id)
), expected AS (
    SELECT 'tgt_user', company_id, user_id FROM survivors
    UNION ALL SELECT 'tgt_controller', company_id, unit_id FROM synced_controllers
    UNION ALL SELECT 'tgt_assignment', company_id, id FROM kept_grants LEFT JOIN synced_controllers USING (unit_id)
)
SELECT table_name, company_id, count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'expected') AS expected_rows, count(*) FILTER (side = 'both') AS shared_keys,
       stored_rows = shared_keys AND expected_rows = shared_keys AS in_step
FROM (
    SELECT *, 'stored' AS side FROM present
    UNION ALL SELECT *, 'expected' FROM expected
    UNION ALL SELECT *, 'both' FROM (FROM present INTERSECT FROM expected)
)
GROUP BY table_name, company_id
