-- uses: synced_controllers
SELECT * EXCLUDE (bad), NOT bool_or(bad) OVER () AS committed FROM synced_controllers
