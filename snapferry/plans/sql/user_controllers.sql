SELECT user_id, name AS user_name, email AS user_email, unit_id, system_id, sim_card_no,
       true AS controller_activated, permission, g.created_at AS assigned_at
FROM tgt_assignment g JOIN tgt_user USING (user_id) JOIN tgt_controller USING (unit_id)
WHERE tgt_user.activated AND tgt_controller.activated
