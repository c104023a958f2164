-- uses: poll_violations
WITH bad AS (
    SELECT DISTINCT poll_no, row_key AS unit_id
    FROM poll_violations
    WHERE table_name = 'tgt_controller' AND column_name <> 'billing_email'
), never_absent_since AS (
    FROM (SELECT DISTINCT * FROM poll_controller)
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY poll_no DESC) = dense_rank() OVER (ORDER BY poll_no DESC)
), held AS (
    FROM never_absent_since ANTI JOIN bad USING (poll_no, unit_id)
    QUALIFY poll_no = max(poll_no) OVER (PARTITION BY unit_id)
)
SELECT unit_id, poll_no AS stored_poll, serial_no, sim_card_no, firmware_version, serials,
       (SELECT count(*) FROM bad WHERE bad.unit_id = units.unit_id) AS bad_polls
FROM (SELECT DISTINCT unit_id FROM never_absent_since) units
LEFT JOIN held USING (unit_id)
