WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT * FROM (SELECT doc_id, unnest(w[:greatest(len(w) - 1, 1)]) AS one, unnest(w[2:]) AS two FROM words)
), sets AS (
    SELECT doc_id, concat_ws(' ', one, two) AS shingle, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach GROUP BY doc_id
