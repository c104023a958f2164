-- The devices that the migration offers; `bad` ones break a value rule.
-- uses: white_space
SELECT *,
       (sim_card_no IS NULL OR system_id IS NULL OR serial_no NOT BETWEEN -2147483648 AND 2147483647
        OR list_max([length(rtrim(text, ' '))
                     FOR text IN [sim_card_no, firmware_version, model_type, timezone_id, bar_code, po_number]]) > 50
        OR length(rtrim(system_id, ' ')) > 100 OR length(rtrim(billing_email, ' ')) > 100
        OR length(rtrim(spare_parts, ' ')) > 200 OR length(rtrim(creator, ' ')) > 255) IS TRUE AS bad
FROM (
    SELECT unit_id, nullif(serial_no, 0) AS serial_no, sim_card_no, nullif(acc_manager_id, 0) AS owner_id,
           nullif(manager.company_id, 0) AS company_id, system_id, nullif(firmware_version, '') AS firmware_version,
           nullif(controller_model, '') AS model_type, nullif(linux_time_zone_id, '') AS timezone_id,
           production_status AS status, coalesce(device.activated = 1, false) AS activated, device.date_created,
           date_last_update AS date_last_updated, nullif(site_location, '') AS creator,
           [trim(piece, spaces) FOR piece IN string_split(coalesce(suburb, ''), ',')
               IF trim(piece, spaces) <> ''] AS tags,
           nullif(manager.email, '') AS billing_email, nullif(barcode, '') AS bar_code,
           nullif(cust_po, '') AS po_number, nullif(serials, '') AS spare_parts, nullif(notes, '') AS notes
    FROM (SELECT *, (FROM white_space) AS spaces FROM src_controller) device
    LEFT JOIN src_user manager ON manager.user_id = acc_manager_id
)
