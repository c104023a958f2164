-- uses: accounts
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || email_key AS contact FROM accounts
    UNION ALL
    SELECT user_id, digits
    FROM (SELECT user_id, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits FROM accounts)
    WHERE length(digits) >= 8 AND trim(digits, '0') <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id FROM contacts a JOIN contacts b USING (contact)
), reach(origin, user_id) AS (
    SELECT user_id, user_id FROM accounts
    UNION
    SELECT origin, other_id FROM reach JOIN links USING (user_id) WHERE other_id > origin
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT email_key) OVER (PARTITION BY cluster_id) AS email_count
FROM accounts JOIN (SELECT user_id, min(origin) AS cluster_id FROM reach GROUP BY user_id) USING (user_id)
