-- Whether a whole sync is committed.
-- uses: synced_users, synced_controllers
SELECT NOT EXISTS (FROM synced_users WHERE bad) AND NOT EXISTS (FROM synced_controllers WHERE bad) AS committed
