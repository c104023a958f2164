-- uses: accounts, mapped_grants
SELECT winner_id AS survivor_id, unit_id, count(*) AS grant_count, max(id) AS latest_id,
       arg_max(user_id, id) AS from_user_id, arg_max(permission, id)::SMALLINT AS permission
FROM mapped_grants g JOIN accounts USING (user_id)
WHERE winner_id <> user_id
  AND unit_id IN (SELECT unit_id FROM src_controller)
  AND NOT EXISTS (FROM src_assignment own WHERE own.user_id = winner_id AND own.unit_id = g.unit_id)
GROUP BY winner_id, unit_id
