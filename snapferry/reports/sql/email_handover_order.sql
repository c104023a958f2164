-- uses: survivors
WITH RECURSIVE blocked AS (
    SELECT s.user_id, t.user_id AS holder, min(t.user_id) OVER (PARTITION BY s.user_id) AS blocker_id
    FROM survivors s JOIN tgt_user t ON t.email = s.email AND t.user_id <> s.user_id
), walk(user_id, blocker_id, reached, steps, along_smallest, least_met) AS (
    SELECT user_id, blocker_id, holder, 1, holder = blocker_id, holder FROM blocked
    UNION ALL
    SELECT walk.user_id, walk.blocker_id, holder, steps + 1, along_smallest AND holder = blocked.blocker_id,
           least(least_met, holder)
    FROM walk JOIN blocked ON blocked.user_id = reached
    WHERE reached <> walk.user_id
)
SELECT user_id, blocker_id, if(bool_or(reached = user_id), NULL, max(steps)) AS wave,
       bool_or(reached = user_id) AS in_ring,
       coalesce(min(least_met) FILTER (reached = user_id), arg_max(reached, steps) FILTER (along_smallest)) AS chain_id
FROM walk
GROUP BY user_id, blocker_id
