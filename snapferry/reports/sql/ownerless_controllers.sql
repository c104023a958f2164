-- uses: accounts
SELECT * EXCLUDE (winner_id), if(owner_reason = 'duplicate', winner_id, NULL) AS survivor_id
FROM (
    SELECT unit_id, acc_manager_id, winner_id,
           CASE WHEN acc_manager_id IS NULL OR acc_manager_id = 0 THEN 'unset'
                WHEN user_id IS NULL THEN 'unknown'
                WHEN email_key IS NULL THEN 'no_email'
                WHEN winner_id <> user_id THEN 'duplicate' END AS owner_reason,
           CASE WHEN user_id IS NULL THEN 'no_manager'
                WHEN company_id IS NULL OR company_id = 0 THEN 'unset'
                WHEN company_id NOT IN (SELECT company_id FROM tgt_company) THEN 'unknown' END AS company_reason
    FROM src_controller
    LEFT JOIN accounts ON user_id = acc_manager_id
)
WHERE owner_reason IS NOT NULL OR company_reason IS NOT NULL
