-- Two emails are one edit apart when they are equal around a hole that holds one code point or none.
-- uses: survivors
WITH holes AS (
    SELECT user_id, company_id, email_key, left(email_key, place) AS head, substr(email_key, place + 1 + width) AS tail
    FROM survivors, unnest(range(length(email_key) + 1)) AS places(place), unnest([0, 1]) AS widths(width)
)
SELECT DISTINCT a.user_id AS user_id_a, b.user_id AS user_id_b, a.email_key AS email_a, b.email_key AS email_b,
       coalesce(a.company_id = nullif(b.company_id, 0), false) AS same_company
FROM holes a JOIN holes b USING (head, tail)
WHERE a.user_id < b.user_id
