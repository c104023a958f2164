-- uses: sync_commits, kept_grants
WITH companies AS (
    FROM tgt_company
    ANTI JOIN (SELECT user_id FROM tgt_user EXCEPT SELECT user_id FROM survivors) gone ON gone.user_id = manager_id
), states(committed, table_name, row_key, user_id, company_id, updated_at) AS (
    SELECT true, 'tgt_user', user_id::VARCHAR, user_id, company_id, updated_at FROM synced_users
    UNION ALL SELECT true, 'tgt_company', company_id, manager_id, company_id, updated_at FROM companies
    UNION ALL SELECT true, 'tgt_controller', unit_id, owner_id, companies.company_id, date_last_updated
        FROM synced_controllers LEFT JOIN companies USING (company_id)
    UNION ALL SELECT true, 'tgt_assignment', id, user_id, NULL, TIMESTAMP '2025-07-01' FROM kept_grants
    UNION ALL SELECT true, 'tgt_identity', id, user_id, NULL, NULL FROM tgt_identity SEMI JOIN survivors USING (user_id)
    UNION ALL SELECT true, 'tgt_mfa_factor', id, user_id, NULL, updated_at
        FROM tgt_mfa_factor SEMI JOIN survivors USING (user_id)
    UNION ALL SELECT false, 'tgt_user', user_id, user_id, company_id, updated_at FROM tgt_user
    UNION ALL SELECT false, 'tgt_company', company_id, manager_id, company_id, updated_at FROM tgt_company
    UNION ALL SELECT false, 'tgt_controller', unit_id, owner_id, company_id, date_last_updated FROM tgt_controller
    UNION ALL SELECT false, 'tgt_assignment', id, user_id, NULL, updated_at FROM tgt_assignment
    UNION ALL SELECT false, 'tgt_identity', id, user_id, NULL, NULL FROM tgt_identity
    UNION ALL SELECT false, 'tgt_mfa_factor', id, user_id, NULL, updated_at FROM tgt_mfa_factor
)
SELECT * EXCLUDE (committed), committed FROM states SEMI JOIN sync_commits USING (committed)
