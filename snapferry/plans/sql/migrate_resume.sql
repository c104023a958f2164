-- uses: migration_steps
WITH people AS (
    SELECT max(user_id) AS user_id FROM migrated_users WHERE NOT bad GROUP BY email
), companies AS (
    SELECT min(company_id) AS company_id FROM company_rows WHERE taken AND NOT bad GROUP BY company_name
), devices AS (
    SELECT unit_id
    FROM migrated_controllers
    WHERE NOT bad
      AND (owner_id IS NULL OR owner_id IN (FROM people))
      AND (company_id IS NULL OR company_id IN (FROM companies))
), grants AS (
    SELECT DISTINCT user_id, unit_id FROM src_assignment WHERE user_id IN (FROM people) AND unit_id IN (FROM devices)
), kept(step_no, rows_stored) AS (
    SELECT 1, count(*) FROM people
    UNION ALL SELECT 2, count(*) FROM companies
    UNION ALL SELECT 3, count(*) FROM devices
    UNION ALL SELECT 4, count(*) FROM grants
)
SELECT step_name, status <> 'committed' AS resumed, rows_offered, rows_offered - rows_stored AS rows_quarantined,
       rows_stored
FROM migration_steps JOIN kept USING (step_no)
