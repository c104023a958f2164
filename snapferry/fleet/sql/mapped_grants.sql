-- All source grants, read as a sync reads them.
SELECT seq_key AS id, user_id, unit_id,
       CAST(CASE WHEN access_level = 0 THEN 0 ELSE 50 END AS SMALLINT) AS permission,
       coalesce(send_sms_alarm = 1, false) AS send_sms_alarm,
       coalesce(send_email_alarm IN ('1', 'true'), false) AS send_email_alarm
FROM src_assignment
