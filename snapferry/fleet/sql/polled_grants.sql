-- Each poll's grants once, with the reasons why that poll's sync skips them.
-- uses: polled_users
SELECT g.*,
       CASE WHEN g.user_id IS NULL THEN 'unset'
            WHEN u.user_id IS NULL THEN 'unknown' ELSE dropped_as END AS user_reason,
       CASE WHEN g.unit_id IS NULL THEN 'unset' WHEN c.unit_id IS NULL THEN 'unknown' END AS unit_reason
FROM (SELECT DISTINCT * FROM poll_assignment) g
LEFT JOIN polled_users u ON u.poll_no = g.poll_no AND u.user_id = g.user_id
LEFT JOIN (SELECT DISTINCT poll_no, unit_id FROM poll_controller) c ON c.poll_no = g.poll_no AND c.unit_id = g.unit_id
