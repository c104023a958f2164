WITH candidates AS (
    SELECT *, min(user_id) OVER (PARTITION BY company_id) AS taken_user_id
    FROM src_user
    WHERE production = 1 AND company_id IS NOT NULL
)
SELECT c.user_id, c.company_id, c.taken_user_id, c.user_name AS ignored_name, t.user_name AS taken_name,
       [pair[1]
        FOR pair IN [['email', c.email, t.email], ['jw_code', c.jw_code, t.jw_code], ['logo', c.logo, t.logo],
                     ['mobile', c.mobile, t.mobile], ['user_name', c.user_name, t.user_name]]
        IF coalesce(pair[2], '') <> coalesce(pair[3], '')] AS differing_columns
FROM candidates c
JOIN src_user t ON t.user_id = c.taken_user_id AND t.user_id <> c.user_id
