-- The groups of documents whose three-word shingle sets are linked by a Jaccard similarity of 0.9 or more.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sets AS (
    SELECT doc, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc) GROUP BY doc, doc_id
), members AS (
    SELECT doc, n_shingles, shingle FROM sets JOIN shingles USING (doc)
), links AS (
    SELECT own.doc, other.doc AS partner
    FROM members own JOIN members other ON own.shingle = other.shingle AND own.doc <> other.doc
    GROUP BY own.doc, other.doc, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (own.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, n_shingles, (SELECT min(doc_id) FROM reached WHERE reached.doc = sets.doc) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets
