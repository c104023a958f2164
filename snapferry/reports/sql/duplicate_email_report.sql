-- uses: survivors
SELECT a.user_id, a.email, a.email_key, s.user_id AS survivor_id,
       count(*) OVER (PARTITION BY a.email_key) + 1 AS group_size,
       CASE WHEN s.activated = 1 AND a.activated IS DISTINCT FROM 1 THEN 'activated'
            WHEN s.user_type_id = 24 AND a.user_type_id IS DISTINCT FROM 24 THEN 'type'
            ELSE 'id' END AS reason
FROM accounts a
JOIN survivors s ON s.email_key = a.email_key AND s.user_id <> a.user_id
