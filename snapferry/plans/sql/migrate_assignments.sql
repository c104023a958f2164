-- uses: mapped_grants
SELECT *, NOT bool_or(user_orphan OR unit_orphan OR pair_repeated) OVER () AS committed
FROM (
    SELECT * REPLACE (false AS send_email_alarm),
           TIMESTAMP '2025-07-01' AS created_at, TIMESTAMP '2025-07-01' AS updated_at,
           (user_id IN (SELECT user_id FROM tgt_user)) IS NOT TRUE AS user_orphan,
           (unit_id IN (SELECT unit_id FROM tgt_controller)) IS NOT TRUE AS unit_orphan,
           user_id IS NOT NULL AND unit_id IS NOT NULL
               AND count(*) OVER (PARTITION BY user_id, unit_id) > 1 AS pair_repeated
    FROM mapped_grants
)
