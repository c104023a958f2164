WITH RECURSIVE companies AS (
    SELECT company_id, count(*) AS members FROM src_user WHERE company_id <> 0 GROUP BY company_id
), crossings AS (
    SELECT holder.company_id AS a, manager.company_id AS b
    FROM src_assignment g
    JOIN src_user holder ON holder.user_id = g.user_id AND holder.user_type_id IS DISTINCT FROM 22
    JOIN src_controller USING (unit_id)
    JOIN src_user manager ON manager.user_id = acc_manager_id
    WHERE holder.company_id <> 0 AND manager.company_id <> 0
), links(company_id, other_id) AS (
    SELECT a, b FROM crossings UNION SELECT b, a FROM crossings
), reach(origin, company_id) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT origin, other_id FROM reach JOIN links USING (company_id) WHERE other_id > origin
)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_companies,
       CAST(sum(members) OVER (PARTITION BY group_id) AS BIGINT) AS group_users
FROM companies JOIN (SELECT company_id, min(origin) AS group_id FROM reach GROUP BY company_id) USING (company_id)
