-- uses: company_rows
SELECT * EXCLUDE (taken, bad),
       NOT EXISTS (FROM company_rows WHERE bad) AND count(*) OVER () = count(DISTINCT company_name) OVER () AS committed
FROM company_rows
WHERE taken
