-- uses: migrated_controllers
SELECT company_id, tag, count(DISTINCT unit_id) AS unit_count,
       count(DISTINCT unit_id) FILTER (activated) AS active_units, count(*) AS mentions
FROM (SELECT unit_id, company_id, activated, unnest(tags) AS tag FROM migrated_controllers)
GROUP BY company_id, tag
