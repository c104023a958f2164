-- The grants that a sync keeps.
-- uses: survivors, mapped_grants
SELECT *
FROM mapped_grants
WHERE user_id IN (SELECT user_id FROM survivors) AND unit_id IN (SELECT unit_id FROM src_controller)
QUALIFY id = max(id) OVER (PARTITION BY user_id, unit_id)
