WITH split AS (
    SELECT doc_id, regexp_extract_all(normal_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (${lower_case_texts})
), runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER next_four AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license '),
           ('apache-2', 'apache license version 2 '),
           ('cc-by-nc', 'cc by nc ')
), places AS (
    SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
