-- The key of every delivered row of the three poll tables.
SELECT 'poll_user' AS table_name, poll_no, polled_at, user_id AS row_key FROM poll_user
UNION ALL SELECT 'poll_controller', poll_no, polled_at, unit_id FROM poll_controller
UNION ALL SELECT 'poll_assignment', poll_no, polled_at, seq_key FROM poll_assignment
