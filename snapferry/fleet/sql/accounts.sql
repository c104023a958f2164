-- Source accounts with their email key, the survivor of that key, and the values derived from them.
-- uses: white_space
SELECT *,
       CASE WHEN email_key IS NOT NULL THEN first_value(user_id) OVER (
           PARTITION BY email_key
           ORDER BY coalesce(activated = 1, false) DESC, coalesce(user_type_id = 24, false) DESC, user_id DESC
       ) END AS winner_id,
       coalesce(nullif(user_name, ''), nullif(name, ''), email) AS display_name,
       CASE WHEN user_type_id = 22 THEN ['super']
            WHEN production = 1 THEN ['manager', 'owner']
            WHEN user_type_id = 24 THEN ['manager']
            ELSE ['operator'] END AS roles,
       CASE WHEN user_type_id = 22 THEN []
            WHEN production = 1 OR user_type_id = 24 THEN [company_id]
            ELSE [] END AS managed_company_ids
FROM (SELECT *, nullif(trim(lower(email), (FROM white_space)), '') AS email_key FROM src_user)
