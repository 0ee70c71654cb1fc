WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL AND width > 0
), item_windows AS (
    SELECT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
