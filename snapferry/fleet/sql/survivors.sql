-- The accounts that a sync keeps.
-- uses: accounts
SELECT * FROM accounts WHERE user_id = winner_id
