WITH polls AS (
    SELECT poll_no, row_number() OVER (ORDER BY poll_no) AS place FROM poll_controller GROUP BY poll_no
), states AS (
    SELECT DISTINCT unit_id, place, c.poll_no, nullif(acc_manager_id, 0) AS manager_id,
           nullif(company_id, 0) AS company_id
    FROM poll_controller c
    JOIN polls USING (poll_no)
    LEFT JOIN poll_user u ON u.poll_no = c.poll_no AND user_id = nullif(acc_manager_id, 0)
), runs AS (
    SELECT unit_id, manager_id, company_id, min(poll_no) AS from_poll, max(place) + 1 AS place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY unit_id, manager_id, company_id ORDER BY place) AS island
        FROM states
    )
    GROUP BY unit_id, manager_id, company_id, island
)
SELECT unit_id, CAST(row_number() OVER (PARTITION BY unit_id ORDER BY from_poll) AS INTEGER) AS version_no,
       manager_id, company_id, from_poll, poll_no AS to_poll
FROM runs LEFT JOIN polls USING (place)
