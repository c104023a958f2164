-- uses: sync_commits, kept_grants
WITH counted(table_name, stored, lost, synced) AS (
    SELECT 'tgt_user', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)),
           (SELECT count(*) FROM survivors)
    FROM tgt_user
    UNION ALL
    SELECT 'tgt_controller', count(*), count(*) FILTER (unit_id NOT IN (SELECT unit_id FROM src_controller)),
           (SELECT count(*) FROM src_controller)
    FROM tgt_controller
    UNION ALL
    SELECT 'tgt_assignment', count(*), count(*) FILTER (id NOT IN (SELECT id FROM kept_grants)),
           (SELECT count(*) FROM kept_grants)
    FROM tgt_assignment
    UNION ALL
    SELECT 'tgt_company', count(*), 0, NULL FROM tgt_company
    UNION ALL
    SELECT 'tgt_identity', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)), NULL
    FROM tgt_identity
    UNION ALL
    SELECT 'tgt_mfa_factor', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)), NULL
    FROM tgt_mfa_factor
), attempts AS (
    SELECT limit_percent, table_name, valid, coalesce(synced, stored - lost) AS final,
           if(limit_percent = 30 AND first_commits, final, stored) AS rows_before,
           if(limit_percent = 30 AND first_commits, 0, lost) AS rows_lost,
           100 * rows_lost > limit_percent * rows_before AS over_limit
    FROM (SELECT *, committed AS valid, committed AND NOT bool_or(10 * lost > stored) OVER () AS first_commits
          FROM counted, sync_commits),
         (VALUES (10), (30)) limits(limit_percent)
), judged AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid'
                   WHEN bool_or(over_limit) OVER (PARTITION BY limit_percent) THEN 'over_limit'
                   ELSE 'committed' END AS outcome
    FROM attempts
)
SELECT limit_percent, table_name, rows_before, rows_lost, over_limit, outcome,
       if(outcome = 'committed', final, rows_before) AS rows_after
FROM judged
