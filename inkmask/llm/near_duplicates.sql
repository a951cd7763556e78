-- Each document's group and number of links, by a Jaccard similarity of 0.8 between sets of 5-word shingles.
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct(list_transform(
               range(greatest(len(words) - 4, sign(len(words)))),
               lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id,
       len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links,
       NOT EXISTS (FROM reached WHERE reached.doc_id = sets.doc_id AND other < sets.doc_id) AS kept
FROM sets
