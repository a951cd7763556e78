-- The ten best documents for each benchmark item, by scoring every document that shares a term with it (DuckDB).
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), frequencies AS (
    SELECT is_item, row_no, id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY is_item, row_no))::BIGINT AS n
    FROM (SELECT is_item, row_no, id,
                 unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY is_item, row_no, id, term
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df FROM frequencies WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, doc.id AS doc_id,
           sum(item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * doc.tf // (1000 * doc.tf + 8 * (25 + 75 * doc.n * n_documents // n_terms))))::BIGINT
               AS score
    FROM frequencies AS item JOIN postings AS doc USING (term), corpus
    WHERE item.is_item
    GROUP BY item.row_no, item.id, doc.row_no, doc.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
