-- uses: company_rows
SELECT *,
       NOT EXISTS (FROM company_rows WHERE bad AND origin = 'source')
       AND count(*) OVER () = count(DISTINCT company_name) OVER () AS committed
FROM (
    SELECT * EXCLUDE (origin, taken, bad), origin = 'source' AS added
    FROM company_rows c
    WHERE origin = 'manual' OR taken AND NOT EXISTS (FROM tgt_company t WHERE t.company_id = c.company_id)
)
