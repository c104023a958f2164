-- The device table after a sync; `bad` rows break a value rule.
-- uses: survivors, migrated_controllers
SELECT m.* REPLACE (
    if(m.owner_id IN (SELECT user_id FROM survivors), m.owner_id, NULL) AS owner_id,
    if(m.company_id IN (SELECT company_id FROM tgt_company), m.company_id, NULL) AS company_id,
    if(t.unit_id IS NULL, coalesce(m.date_created, TIMESTAMP '2025-07-01'), t.date_created) AS date_created,
    coalesce(if(t.unit_id IS NULL, m.date_last_updated, NULL), TIMESTAMP '2025-07-01') AS date_last_updated
)
FROM migrated_controllers m
LEFT JOIN tgt_controller t ON t.unit_id = m.unit_id
