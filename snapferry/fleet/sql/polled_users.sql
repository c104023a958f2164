-- Each poll's accounts once, with the reason why that poll's sync drops them; null for survivors.
-- uses: white_space
SELECT *,
       coalesce(nullif(user_name, ''), nullif(name, ''), email) AS display_name,
       if(trim(mobile, (FROM white_space)) <> '', mobile, '0000000000') AS stored_mobile,
       CASE WHEN email_key IS NULL THEN 'no_email'
            WHEN row_number() OVER (
                PARTITION BY poll_no, email_key
                ORDER BY coalesce(activated = 1, false) DESC, coalesce(user_type_id = 24, false) DESC, user_id DESC
            ) > 1 THEN 'duplicate' END AS dropped_as
FROM (SELECT DISTINCT *, nullif(trim(lower(email), (FROM white_space)), '') AS email_key FROM poll_user)
