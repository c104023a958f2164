SELECT unit_id, company_id, count(*) OVER (PARTITION BY company_id) AS group_size, s.unit_id IS NOT NULL AS in_source,
       coalesce(s.sim_card_no = t.sim_card_no AND s.system_id = t.system_id, false) AS identifiers_match
FROM tgt_controller t LEFT JOIN src_controller s USING (unit_id)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY sha256(CAST(unit_id AS VARCHAR))) <= 5
