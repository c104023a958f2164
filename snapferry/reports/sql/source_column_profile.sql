-- uses: white_space, source_cells
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
       count(*) FILTER (is_cell AND text IS NULL) AS null_count,
       count(*) FILTER (if(is_text, text = '', text IN ('0', 'false'))) AS empty_count,
       count(*) FILTER (is_text AND trim(text, (FROM white_space)) <> text) AS padded_count,
       count(DISTINCT text) AS distinct_count,
       CAST(max(length(text)) FILTER (is_text) AS INTEGER) AS max_length
FROM source_cells
GROUP BY table_name, column_name
