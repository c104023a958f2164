-- The target's grants, and whether a sync deletes one of their parents.
-- uses: survivors
SELECT *,
       user_id NOT IN (SELECT user_id FROM survivors)
           OR unit_id NOT IN (SELECT unit_id FROM src_controller) AS is_cascaded
FROM tgt_assignment
