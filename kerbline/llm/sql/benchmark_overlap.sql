WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]
    ) AS run
    FROM items WHERE len(words) > 0
), places AS (
    SELECT doc_id, generate_subscripts(plain_words, 1) AS place, unnest(plain_words) AS word FROM $folded_documents
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
    FROM places
), runs AS (
    SELECT doc_id, place, array_to_string(words[1:width], ' ') AS run FROM ahead, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (run)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(plain_words) AS n_words FROM $folded_documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
