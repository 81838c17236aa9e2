WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM (SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW in_order AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n_words
), sizes AS (
    SELECT row_id, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_id) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (
        SELECT one.row_id AS a, other.row_id AS b, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.row_id = a
    JOIN sizes AS other ON other.row_id = b
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT row_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT a, reached_id FROM reached JOIN links ON b = row_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (row_id)
GROUP BY row_id, doc_id, n_shingles
