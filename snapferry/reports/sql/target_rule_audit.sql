WITH records(table_name, record) AS (
    SELECT 'tgt_user', to_json(tgt_user) FROM tgt_user
    UNION ALL SELECT 'tgt_company', to_json(tgt_company) FROM tgt_company
    UNION ALL SELECT 'tgt_controller', to_json(tgt_controller) FROM tgt_controller
    UNION ALL SELECT 'tgt_assignment', to_json(tgt_assignment) FROM tgt_assignment
    UNION ALL SELECT 'tgt_identity', to_json(tgt_identity) FROM tgt_identity
    UNION ALL SELECT 'tgt_mfa_factor', to_json(tgt_mfa_factor) FROM tgt_mfa_factor
), declared(table_name, required, lengths, uniques, parents) AS (VALUES
    ('tgt_user',
     ['user_id', 'company_id', 'email', 'name', 'password_hash', 'activated', 'mfa_enabled', 'linked_providers'],
     MAP {'email': 100, 'mobile': 50, 'name': 100, 'password_hash': 255, 'avatar': 255},
     ['user_id', 'email'], MAP {}),
    ('tgt_company', ['company_id', 'company_name', 'activated'],
     MAP {'company_name': 200, 'jw_code': 20, 'description': 200, 'phone': 50, 'email': 100, 'company_logo': 500},
     ['company_id', 'company_name'], MAP {'manager_id': 'tgt_user'}),
    ('tgt_controller', ['unit_id', 'sim_card_no', 'system_id', 'activated'],
     MAP {'sim_card_no': 50, 'system_id': 100, 'firmware_version': 50, 'model_type': 50, 'timezone_id': 50,
          'creator': 255, 'billing_email': 100, 'bar_code': 50, 'po_number': 50, 'spare_parts': 200},
     ['unit_id'], MAP {'owner_id': 'tgt_user', 'company_id': 'tgt_company'}),
    ('tgt_assignment', ['id', 'user_id', 'unit_id', 'permission'], MAP {},
     ['id', 'user_id, unit_id'], MAP {'user_id': 'tgt_user', 'unit_id': 'tgt_controller'}),
    ('tgt_identity', ['id', 'user_id', 'provider', 'provider_user_id'],
     MAP {'provider': 50, 'provider_user_id': 255, 'provider_email': 100},
     ['id', 'provider, provider_user_id'], MAP {'user_id': 'tgt_user'}),
    ('tgt_mfa_factor', ['id', 'user_id', 'factor_type', 'is_enabled', 'is_verified', 'is_primary'],
     MAP {'factor_type': 50}, ['id'], MAP {'user_id': 'tgt_user'})
), rules(table_name, rule, column_name, max_length, parent) AS (
    SELECT table_name, 'required', unnest(required), NULL, NULL FROM declared
    UNION ALL SELECT table_name, 'length', unnest(map_keys(lengths)), unnest(map_values(lengths)), NULL FROM declared
    UNION ALL SELECT table_name, 'unique', unnest(uniques), NULL, NULL FROM declared
    UNION ALL SELECT table_name, 'orphan', unnest(map_keys(parents)), NULL, unnest(map_values(parents)) FROM declared
    UNION ALL SELECT 'tgt_controller', 'range', 'serial_no', NULL, NULL
), parent_keys AS (
    SELECT table_name || ' ' || (record ->> required[1]) FROM records JOIN declared USING (table_name)
), cells AS (
    SELECT rules.*, record IS NOT NULL AS is_cell, record ->> column_name AS text,
           [record ->> part FOR part IN string_split(column_name, ', ')] AS parts
    FROM rules LEFT JOIN records USING (table_name)
)
SELECT table_name, rule, column_name, count(*) FILTER (is_cell AND fails) AS failing_rows
FROM (
    SELECT *,
           CASE rule
               WHEN 'required' THEN text IS NULL
               WHEN 'length' THEN length(rtrim(text, ' ')) > max_length
               WHEN 'range' THEN text IS NOT NULL AND TRY_CAST(text AS INTEGER) IS NULL
               WHEN 'unique' THEN count(*) OVER (PARTITION BY table_name, rule, column_name, parts) > 1
               ELSE text IS NOT NULL AND parent || ' ' || text NOT IN (FROM parent_keys)
           END AS fails
    FROM cells
)
GROUP BY table_name, rule, column_name
