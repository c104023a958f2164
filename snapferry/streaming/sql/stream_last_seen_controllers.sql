SELECT unit_id, min(poll_no) OVER device AS first_poll, poll_no AS last_poll, count(*) OVER device AS polls_seen,
       polled_at AS last_seen_at, acc_manager_id, firmware_version, production_status, activated,
       poll_no < max(poll_no) OVER () AS vanished
FROM (SELECT DISTINCT * FROM poll_controller)
WINDOW device AS (PARTITION BY unit_id)
QUALIFY poll_no = max(poll_no) OVER device
