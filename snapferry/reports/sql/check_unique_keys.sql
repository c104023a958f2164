SELECT rule, key_value, count(*) AS row_count, min(row_key) AS first_key, max(row_key) AS last_key
FROM (
    SELECT 'email' AS rule, email AS key_value, user_id AS row_key FROM src_user
    UNION ALL SELECT 'company_id', CAST(company_id AS VARCHAR), user_id FROM src_user WHERE production = 1
    UNION ALL SELECT 'company_name', user_name, user_id FROM src_user WHERE production = 1
    UNION ALL SELECT 'grant_pair', user_id || '|' || unit_id, seq_key FROM src_assignment
)
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING count(*) > 1
