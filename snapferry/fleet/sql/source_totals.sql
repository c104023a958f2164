-- Control totals of the three source tables.
-- uses: source_cells
SELECT table_name, count(DISTINCT row_key) AS row_count, min(row_key) AS min_key, max(row_key) AS max_key,
       count(*) FILTER (is_cell AND text IS NULL) AS null_values, count(*) FILTER (text = '') AS empty_texts,
       CAST(coalesce(sum(length(text)) FILTER (is_text), 0) AS BIGINT) AS text_length
FROM source_cells
GROUP BY table_name
