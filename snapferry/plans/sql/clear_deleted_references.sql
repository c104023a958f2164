WITH people AS (
    SELECT user_id FROM tgt_user EXCEPT SELECT user_id FROM src_user
), judged AS (
    SELECT *,
           (owner_id IN (FROM people)) IS TRUE AS owner_gone,
           (company_id IN (SELECT company_id FROM tgt_company WHERE manager_id IN (FROM people)))
               IS TRUE AS company_gone
    FROM tgt_controller
)
SELECT unit_id, if(owner_gone, NULL, owner_id) AS owner_id, if(company_gone, NULL, company_id) AS company_id,
       owner_gone OR company_gone AS touched,
       if(owner_gone OR company_gone, TIMESTAMP '2025-07-01', date_last_updated) AS date_last_updated
FROM judged
