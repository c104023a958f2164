SELECT column_name, raw_value, count(*) AS row_count,
       CASE WHEN column_name LIKE '%access_level' THEN if(raw_value = '0', 0, 50)
            WHEN column_name LIKE '%email_alarm' THEN 0
            ELSE if(raw_value = '1', 1, 0) END AS migrate_value,
       CASE WHEN column_name LIKE '%access_level' THEN if(raw_value = '0', 0, 50)
            ELSE if(raw_value IN ('1', 'true'), 1, 0) END AS sync_value
FROM (
    SELECT 'src_assignment.send_email_alarm' AS column_name, send_email_alarm AS raw_value FROM src_assignment
    UNION ALL SELECT 'src_assignment.send_sms_alarm', CAST(send_sms_alarm AS VARCHAR) FROM src_assignment
    UNION ALL SELECT 'src_assignment.access_level', CAST(access_level AS VARCHAR) FROM src_assignment
    UNION ALL SELECT 'src_controller.activated', CAST(activated AS VARCHAR) FROM src_controller
    UNION ALL SELECT 'src_user.activated', CAST(activated AS VARCHAR) FROM src_user
    UNION ALL SELECT 'src_user.production', CAST(production AS VARCHAR) FROM src_user
)
GROUP BY column_name, raw_value
