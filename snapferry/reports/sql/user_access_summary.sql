WITH held(user_id, unit_id, way) AS (
    SELECT user_id, unit_id, 'granted' FROM tgt_assignment JOIN tgt_controller USING (unit_id)
    UNION ALL
    SELECT owner_id, unit_id, 'owned' FROM tgt_controller
    UNION ALL
    SELECT user_id, unit_id, 'managed'
    FROM (SELECT user_id, unnest(managed_company_ids) AS company_id FROM tgt_user)
    JOIN tgt_controller USING (company_id)
)
SELECT user_id,
       count(DISTINCT unit_id) FILTER (way = 'granted') AS granted_units,
       count(DISTINCT unit_id) FILTER (way = 'owned') AS owned_units,
       count(DISTINCT unit_id) FILTER (way = 'managed') AS managed_units,
       count(DISTINCT unit_id) AS total_units,
       coalesce(list_contains(roles, 'super'), false) AS is_super
FROM tgt_user LEFT JOIN held USING (user_id)
GROUP BY user_id, roles
