-- uses: kept_grants
SELECT user_id, display_name AS user_name, email AS user_email, unit_id, system_id, sim_card_no, permission
FROM kept_grants JOIN survivors u USING (user_id) JOIN src_controller c USING (unit_id)
WHERE u.activated = 1 AND c.activated = 1
