-- The migration's four steps, each judged as if those before it had committed, and its real status.
-- uses: migrated_users, company_rows, migrated_controllers
WITH devices AS (
    SELECT bad,
           owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM migrated_users)
           OR company_id IS NOT NULL AND NOT EXISTS (FROM company_rows c WHERE c.company_id = m.company_id) AS orphan
    FROM migrated_controllers m
), grants AS (
    SELECT *,
           (user_id IN (SELECT user_id FROM migrated_users)
            AND unit_id IN (SELECT unit_id FROM src_controller)) IS NOT TRUE AS orphan
    FROM src_assignment
), steps(step_no, step_name, rows_offered, orphan_rows, next_id, passes) AS (
    SELECT 1, 'users', count(*), 0, NULL, count(*) FILTER (bad) = 0 AND count(*) = count(DISTINCT email)
    FROM migrated_users
    UNION ALL
    SELECT 2, 'companies', count(*) FILTER (taken), 0, coalesce(max(company_id), 0) + 1,
           count(*) FILTER (bad) = 0 AND count(*) FILTER (taken) = count(DISTINCT company_name) FILTER (taken)
    FROM company_rows
    UNION ALL
    SELECT 3, 'controllers', count(*), count(*) FILTER (orphan), NULL, count(*) FILTER (bad OR orphan) = 0
    FROM devices
    UNION ALL
    SELECT 4, 'assignments', count(*), count(*) FILTER (orphan), coalesce(max(seq_key), 0) + 1,
           count(*) FILTER (orphan) = 0 AND count(*) = count(DISTINCT (user_id, unit_id))
    FROM grants
)
SELECT *,
       CASE WHEN EXISTS (FROM steps earlier WHERE earlier.step_no < steps.step_no AND NOT earlier.passes) THEN 'skipped'
            WHEN passes THEN 'committed'
            ELSE 'failed' END AS status
FROM steps
