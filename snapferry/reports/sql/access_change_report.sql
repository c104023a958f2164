-- uses: kept_grants
WITH earlier AS (
    SELECT user_id, unit_id, max(permission) AS permission_before
    FROM tgt_assignment JOIN tgt_user u USING (user_id) JOIN tgt_controller c USING (unit_id)
    WHERE u.activated AND c.activated
    GROUP BY user_id, unit_id
), later AS (
    SELECT user_id, unit_id, permission AS permission_after
    FROM kept_grants JOIN survivors u USING (user_id) JOIN src_controller c USING (unit_id)
    WHERE u.activated = 1 AND c.activated = 1
)
SELECT *,
       CASE WHEN permission_after > permission_before THEN 'raised'
            WHEN permission_after < permission_before THEN 'lowered'
            WHEN permission_after IS NULL THEN 'lost'
            ELSE 'gained' END AS change_kind
FROM earlier FULL JOIN later USING (user_id, unit_id)
WHERE permission_before IS DISTINCT FROM permission_after
