-- uses: migrated_users
SELECT * EXCLUDE (bad), NOT bool_or(bad) OVER () AND count(*) OVER () = count(DISTINCT email) OVER () AS committed
FROM migrated_users
