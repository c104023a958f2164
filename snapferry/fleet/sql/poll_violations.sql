-- Every mapped value of a poll that breaks a rule of the target.
-- uses: polled_users
WITH people AS (
    FROM polled_users WHERE dropped_as IS NULL
), devices AS (
    SELECT DISTINCT c.*, u.email
    FROM poll_controller c
    LEFT JOIN polled_users u ON u.poll_no = c.poll_no AND u.user_id = c.acc_manager_id
), cells(poll_no, table_name, row_key, column_name, text, required, max_length) AS (
    SELECT poll_no, 'tgt_user', user_id, cell.*
    FROM people, LATERAL (VALUES
        ('company_id', CAST(company_id AS VARCHAR), true, NULL), ('email', email, true, 100),
        ('mobile', stored_mobile, false, 50), ('name', display_name, true, 100),
        ('password_hash', password_hash, true, 255)) cell
    UNION ALL
    SELECT poll_no, 'tgt_controller', unit_id, cell.*
    FROM devices, LATERAL (VALUES
        ('sim_card_no', sim_card_no, true, 50), ('system_id', system_id, true, 100),
        ('firmware_version', firmware_version, false, 50), ('model_type', controller_model, false, 50),
        ('timezone_id', linux_time_zone_id, false, 50), ('creator', site_location, false, 255),
        ('billing_email', email, false, 100), ('bar_code', barcode, false, 50),
        ('po_number', cust_po, false, 50), ('spare_parts', serials, false, 200)) cell
)
SELECT poll_no, table_name, row_key, column_name, if(text IS NULL, 'required', 'length') AS rule
FROM cells
WHERE required AND text IS NULL OR length(rtrim(text, ' ')) > max_length
UNION ALL
SELECT poll_no, 'tgt_controller', unit_id, 'serial_no', 'range'
FROM devices
WHERE serial_no NOT BETWEEN -2147483648 AND 2147483647
