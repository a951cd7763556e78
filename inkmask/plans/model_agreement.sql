-- The entity model's labels against the tagger's, over the spans that overlap (DuckDB).
WITH entities AS (
    SELECT DISTINCT mail_id, start_char, end_char, label FROM model_entities
    WHERE label IS NOT NULL AND 0 <= start_char AND start_char < end_char
), tags AS (
    SELECT DISTINCT mail_id, start_char, end_char, label FROM token_tags
    WHERE label IS NOT NULL AND 0 <= start_char AND start_char < end_char
)
SELECT e.label AS entity_label, t.label AS token_label, count(*) AS n_pairs,
       count(DISTINCT coalesce(e.mail_id, t.mail_id)) AS n_mails
FROM entities AS e
FULL JOIN tags AS t ON e.mail_id = t.mail_id AND e.start_char < t.end_char AND t.start_char < e.end_char
GROUP BY e.label, t.label
