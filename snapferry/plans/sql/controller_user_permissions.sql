SELECT id, user_id, name AS user_name, email AS user_email, unit_id, system_id, sim_card_no, permission,
       send_sms_alarm, send_email_alarm, g.created_at, g.updated_at
FROM tgt_assignment g JOIN tgt_user USING (user_id) JOIN tgt_controller USING (unit_id)
