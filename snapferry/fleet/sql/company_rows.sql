-- Every candidate and hand-kept company. The migration uses the `taken` ones; `bad` ones break a value rule.
SELECT *,
       row_number() OVER (PARTITION BY company_id ORDER BY origin DESC, manager_id) = 1 AS taken,
       (company_id IS NULL OR company_name IS NULL OR length(rtrim(company_name, ' ')) > 200
        OR length(rtrim(jw_code, ' ')) > 20 OR length(rtrim(description, ' ')) > 200 OR length(rtrim(phone, ' ')) > 50
        OR length(rtrim(email, ' ')) > 100 OR length(rtrim(company_logo, ' ')) > 500) IS TRUE AS bad
FROM (
    SELECT company_id, user_name AS company_name, user_id AS manager_id, nullif(jw_code, '') AS jw_code,
           user_name AS description, nullif(mobile, '') AS phone, nullif(email, '') AS email,
           coalesce(nullif(logo, ''), 'YourLogoGoesToHere.JPG') AS company_logo, true AS activated,
           date_created AS created_at, last_update_date AS updated_at, 'source' AS origin
    FROM src_user
    WHERE production = 1
    UNION ALL
    SELECT *, 'manual' FROM tgt_company
)
