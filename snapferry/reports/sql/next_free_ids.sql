-- uses: kept_grants, company_rows
SELECT 'tgt_company' AS table_name,
       (SELECT coalesce(max(company_id) + 1, 1) FROM tgt_company) AS next_id,
       (SELECT coalesce(max(company_id) + 1, 1) FROM company_rows) AS next_id_after_load
UNION ALL
SELECT 'tgt_assignment',
       (SELECT coalesce(max(id) + 1, 1) FROM tgt_assignment),
       (SELECT coalesce(max(id) + 1, 1) FROM kept_grants)
