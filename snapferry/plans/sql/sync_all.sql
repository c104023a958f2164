-- uses: sync_commits, kept_grants, stored_grants
WITH counted(table_name, rows_before, cascaded_rows, stale, synced) AS (
    SELECT 'tgt_user', count(*), 0, count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)),
           (SELECT count(*) FROM survivors)
    FROM tgt_user
    UNION ALL
    SELECT 'tgt_controller', count(*), 0, count(*) FILTER (unit_id NOT IN (SELECT unit_id FROM src_controller)),
           (SELECT count(*) FROM src_controller)
    FROM tgt_controller
    UNION ALL
    SELECT 'tgt_assignment', count(*), count(*) FILTER (is_cascaded),
           count(*) FILTER (NOT is_cascaded AND id NOT IN (SELECT id FROM kept_grants)),
           (SELECT count(*) FROM kept_grants)
    FROM stored_grants
    UNION ALL
    SELECT 'tgt_company', count(*), 0, 0, NULL FROM tgt_company
    UNION ALL
    SELECT 'tgt_identity', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)), 0, NULL
    FROM tgt_identity
    UNION ALL
    SELECT 'tgt_mfa_factor', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM survivors)), 0, NULL
    FROM tgt_mfa_factor
)
SELECT table_name, rows_before, cascaded_rows AS "cascaded", stale, coalesce(synced - staying, 0) AS inserted,
       if(synced IS NULL, 0, staying) AS updated, if(commits, coalesce(synced, staying), rows_before) AS rows_after,
       commits AS committed
FROM (SELECT *, rows_before - cascaded_rows - stale AS staying, (FROM sync_commits) AS commits FROM counted)
