-- uses: kept_grants
WITH earlier AS (
    FROM tgt_assignment WHERE user_id IN (SELECT user_id FROM tgt_user WHERE activated)
), later AS (
    FROM kept_grants WHERE user_id IN (SELECT user_id FROM survivors WHERE activated = 1)
)
SELECT *, (sms_before > 0 OR email_before > 0) AND sms_after = 0 AND email_after = 0 AS goes_silent
FROM (
    SELECT unit_id,
           (SELECT count(*) FROM earlier g WHERE g.unit_id = c.unit_id AND send_sms_alarm) AS sms_before,
           (SELECT count(*) FROM earlier g WHERE g.unit_id = c.unit_id AND send_email_alarm) AS email_before,
           (SELECT count(*) FROM later g WHERE g.unit_id = c.unit_id AND send_sms_alarm) AS sms_after,
           (SELECT count(*) FROM later g WHERE g.unit_id = c.unit_id AND send_email_alarm) AS email_after
    FROM src_controller c
    WHERE activated = 1
)
