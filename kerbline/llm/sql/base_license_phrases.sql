WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), places AS (
    SELECT doc_id, generate_subscripts(plain_words, 1) - 1 AS place, unnest(plain_words) AS word FROM $folded_documents
), runs AS (
    SELECT doc_id, place,
        string_agg(word || ' ', '')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM places
), found AS (
    SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase || ' ')
)
SELECT
    doc_id,
    n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(plain_words) AS n_words FROM $folded_documents) LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
