-- uses: migrated_controllers
SELECT * EXCLUDE (bad), NOT bool_or(bad OR owner_orphan OR company_orphan) OVER () AS committed
FROM (
    SELECT *,
           owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM tgt_user) AS owner_orphan,
           company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM tgt_company) AS company_orphan
    FROM migrated_controllers
)
