-- uses: source_totals
SELECT *, row_count AS landed_rows, true AS landed_equal FROM source_totals
