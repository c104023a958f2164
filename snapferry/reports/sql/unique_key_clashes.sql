-- uses: kept_grants
SELECT 'tgt_user' AS table_name, s.user_id AS incoming_key, t.user_id AS stored_key,
       t.user_id IN (SELECT user_id FROM survivors) AS stored_stays
FROM survivors s JOIN tgt_user t ON t.email = s.email AND t.user_id <> s.user_id
UNION ALL
SELECT 'tgt_assignment', k.id, t.id, t.id IN (SELECT id FROM kept_grants)
FROM kept_grants k JOIN tgt_assignment t ON t.user_id = k.user_id AND t.unit_id = k.unit_id AND t.id <> k.id
