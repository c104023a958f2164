-- uses: synced_users, synced_controllers
WITH cells(table_name, row_key, column_name, text, required, max_length) AS (
    SELECT 'tgt_user', user_id, cell.*
    FROM synced_users, LATERAL (VALUES
        ('company_id', CAST(company_id AS VARCHAR), true, NULL), ('email', email, true, 100),
        ('mobile', mobile, false, 50), ('name', name, true, 100), ('password_hash', password_hash, true, 255)) cell
    UNION ALL
    SELECT 'tgt_controller', unit_id, cell.*
    FROM synced_controllers, LATERAL (VALUES
        ('sim_card_no', sim_card_no, true, 50), ('system_id', system_id, true, 100),
        ('firmware_version', firmware_version, false, 50), ('model_type', model_type, false, 50),
        ('timezone_id', timezone_id, false, 50), ('creator', creator, false, 255),
        ('billing_email', billing_email, false, 100), ('bar_code', bar_code, false, 50),
        ('po_number', po_number, false, 50), ('spare_parts', spare_parts, false, 200)) cell
)
SELECT table_name, row_key, column_name, if(text IS NULL, 'required', 'length') AS rule,
       length(rtrim(text, ' ')) AS measured, if(text IS NULL, NULL, max_length) AS allowed
FROM cells
WHERE required AND text IS NULL OR measured > max_length
UNION ALL
SELECT 'tgt_controller', unit_id, 'serial_no', 'range', serial_no,
       CAST(if(serial_no < 0, -2147483648, 2147483647) AS BIGINT)
FROM synced_controllers
WHERE serial_no NOT BETWEEN -2147483648 AND 2147483647
