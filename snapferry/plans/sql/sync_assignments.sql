-- uses: kept_grants, stored_grants
SELECT k.*, if(NOT is_cascaded, created_at, TIMESTAMP '2025-07-01') AS created_at, TIMESTAMP '2025-07-01' AS updated_at
FROM kept_grants k
LEFT JOIN stored_grants t ON t.id = k.id
