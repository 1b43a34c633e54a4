-- Each document's words that lie in an occurrence of a 13-word window, or a whole shorter item, of the benchmark.
-- A match is a chain of windows that follow each other in both texts; of equally long ones the last is shown.
WITH texts AS MATERIALIZED (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT row_number() OVER () AS doc, doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc IS NOT NULL
), onwards AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT item_id::VARCHAR AS item_id, text AS item, least(len(words), 13) AS width,
           unnest(range(1, len(words) - width + 2)) AS item_place,
           unnest([list_string_agg(words[i:i + width - 1]) FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts WHERE doc IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc, place, width, list_string_agg(run[:width]) AS run
    FROM onwards JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
), occurrences AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY doc, item, place - item_place ORDER BY place) AS chain
    FROM document_windows JOIN item_windows USING (width, run)
), longest AS (
    SELECT doc, max(place + width) - min(place) AS match_words, min(place) - 1 AS longest_match_start
    FROM occurrences GROUP BY doc, item, place - item_place, chain
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY match_words DESC, longest_match_start DESC) = 1
), hits AS (
    SELECT doc, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc, item_id, unnest(range(place, place + width)) AS word FROM occurrences)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(match_words, 0) AS longest_match,
       longest_match_start
FROM texts LEFT JOIN hits USING (doc) LEFT JOIN longest USING (doc)
WHERE doc IS NOT NULL
