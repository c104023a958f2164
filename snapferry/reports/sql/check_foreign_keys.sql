-- uses: migrated_users, company_rows, migrated_controllers
WITH children(reference_name, parent, id) AS (
    SELECT 'company.manager_id', 'user', manager_id FROM company_rows WHERE taken
    UNION ALL SELECT 'identity.user_id', 'user', user_id FROM tgt_identity
    UNION ALL SELECT 'factor.user_id', 'user', user_id FROM tgt_mfa_factor
    UNION ALL SELECT 'controller.owner_id', 'user', owner_id FROM migrated_controllers
    UNION ALL SELECT 'controller.company_id', 'company', company_id FROM migrated_controllers
    UNION ALL SELECT 'assignment.user_id', 'user', user_id FROM src_assignment
    UNION ALL SELECT 'assignment.unit_id', 'unit', unit_id FROM src_assignment
), parents(parent, id) AS (
    SELECT 'user', user_id FROM migrated_users
    UNION SELECT 'company', company_id FROM company_rows
    UNION SELECT 'unit', unit_id FROM src_controller
)
SELECT reference_name, count(c.parent) AS child_rows, count(c.parent) - count(c.id) AS null_rows,
       count(c.id) - count(p.id) AS orphan_rows, count(DISTINCT c.id) FILTER (p.id IS NULL) AS missing_ids,
       count(p.id) = if(reference_name LIKE 'assignment%', count(c.parent), count(c.id)) AS passed
FROM unnest(['company.manager_id', 'identity.user_id', 'factor.user_id', 'controller.owner_id',
             'controller.company_id', 'assignment.user_id', 'assignment.unit_id']) AS listed(reference_name)
LEFT JOIN children c USING (reference_name)
LEFT JOIN parents p ON p.parent = c.parent AND p.id = c.id
GROUP BY reference_name
