-- The tagger's word pieces merged into whole entities (DuckDB).
WITH tags AS (
    SELECT DISTINCT mail_id, start_char, end_char, label, label[3:] AS kind
    FROM token_tags
    WHERE 0 <= start_char AND start_char < end_char AND label[1:2] IN ('B-', 'I-') AND length(label) > 2
), linked AS (
    SELECT *, kind = lag(kind) OVER in_order AS same_kind, start_char - lag(end_char) OVER in_order AS gap
    FROM tags WINDOW in_order AS (PARTITION BY mail_id ORDER BY start_char, end_char, label)
), numbered AS (
    SELECT *, sum(CASE WHEN same_kind AND (gap = 0 OR gap = 1 AND label LIKE 'I-%') THEN 0 ELSE 1 END)
                  OVER (PARTITION BY mail_id ORDER BY start_char, end_char, label)::INT AS entity_no
    FROM linked
)
SELECT mail_id, entity_no, kind, min(start_char) AS start_char, arg_max(end_char, start_char) AS end_char,
       count(*) AS n_tags
FROM numbered
GROUP BY mail_id, entity_no, kind
