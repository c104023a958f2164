-- uses: migration_steps
SELECT step_no, step_name, status,
       if(status = 'skipped', NULL, rows_offered) AS rows_offered,
       if(status = 'skipped', NULL, orphan_rows) AS orphan_rows,
       if(status = 'committed', rows_offered, 0) AS rows_stored,
       if(status = 'committed', next_id, NULL) AS next_id
FROM migration_steps
