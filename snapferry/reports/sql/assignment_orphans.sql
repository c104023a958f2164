-- uses: migrated_users
SELECT *, row_number() OVER (PARTITION BY reference_name ORDER BY missing_id NULLS LAST, id) AS line_no
FROM (
    SELECT 'user' AS reference_name, seq_key AS id, user_id AS missing_id
    FROM src_assignment ANTI JOIN migrated_users USING (user_id)
    UNION ALL
    SELECT 'unit', seq_key, unit_id FROM src_assignment ANTI JOIN src_controller USING (unit_id)
)
