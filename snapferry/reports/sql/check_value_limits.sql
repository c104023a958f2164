WITH cells(table_name, row_key, column_name, text, allowed) AS (
    SELECT 'src_user', user_id, cell.*
    FROM src_user, LATERAL (VALUES
        ('jw_code', jw_code, 20), ('mobile', mobile, 50), ('email', email, 100), ('user_name', user_name, 100),
        ('name', name, 100), ('password_hash', password_hash, 255), ('logo', logo, 255)) cell
    UNION ALL
    SELECT 'src_controller', unit_id, cell.*
    FROM src_controller, LATERAL (VALUES
        ('sim_card_no', sim_card_no, 50), ('firmware_version', firmware_version, 50),
        ('controller_model', controller_model, 50), ('linux_time_zone_id', linux_time_zone_id, 50),
        ('barcode', barcode, 50), ('cust_po', cust_po, 50), ('system_id', system_id, 100),
        ('serials', serials, 200), ('site_location', site_location, 255)) cell
)
SELECT table_name, row_key, column_name, 'length' AS rule, length(rtrim(text, ' ')) AS measured, allowed
FROM cells
WHERE measured > allowed
UNION ALL
SELECT 'src_controller', unit_id, 'serial_no', 'range', serial_no,
       CAST(if(serial_no < 0, -2147483648, 2147483647) AS BIGINT)
FROM src_controller
WHERE serial_no NOT BETWEEN -2147483648 AND 2147483647
