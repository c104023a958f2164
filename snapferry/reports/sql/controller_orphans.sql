-- uses: migrated_users, company_rows, migrated_controllers
SELECT *, row_number() OVER (PARTITION BY reference_name ORDER BY missing_id, unit_id) AS line_no
FROM (
    SELECT 'owner' AS reference_name, unit_id, owner_id AS missing_id
    FROM migrated_controllers ANTI JOIN migrated_users ON user_id = owner_id
    UNION ALL
    SELECT 'company', unit_id, company_id FROM migrated_controllers ANTI JOIN company_rows USING (company_id)
)
WHERE missing_id IS NOT NULL
