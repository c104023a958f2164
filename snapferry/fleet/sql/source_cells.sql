-- Every cell of the three source tables as text. A column without cells has one row that is no cell.
WITH declared AS (
    SELECT 'src_user' AS table_name, column_name, column_type FROM (DESCRIBE src_user)
    UNION ALL SELECT 'src_controller', column_name, column_type FROM (DESCRIBE src_controller)
    UNION ALL SELECT 'src_assignment', column_name, column_type FROM (DESCRIBE src_assignment)
), records AS (
    SELECT 'src_user' AS table_name, user_id AS row_key, to_json(src_user) AS record FROM src_user
    UNION ALL SELECT 'src_controller', unit_id, to_json(src_controller) FROM src_controller
    UNION ALL SELECT 'src_assignment', seq_key, to_json(src_assignment) FROM src_assignment
)
SELECT table_name, row_key, column_name, column_type = 'VARCHAR' AS is_text, record IS NOT NULL AS is_cell,
       record ->> column_name AS text
FROM declared LEFT JOIN records USING (table_name)
