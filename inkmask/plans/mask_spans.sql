-- Every mail with the ranges of its person and place tags masked, position by position (DuckDB).
WITH characters AS (
    SELECT mail_id, unnest(string_split(text, '')) AS original, unnest(range(length(text))) AS place
    FROM emails WHERE text <> ''
), covered AS (
    SELECT DISTINCT mail_id, '█' AS block,
           unnest(range(greatest(start_char, 0), least(end_char, length(text)))) AS place
    FROM token_tags JOIN emails USING (mail_id)
    WHERE label IN ('B-PER', 'I-PER', 'B-LOC', 'I-LOC') AND start_char < end_char AND text IS NOT NULL
), masked AS (
    SELECT mail_id, string_agg(coalesce(block, original), '' ORDER BY place) AS redacted,
           count(*) FILTER (block <> original) AS n_masked
    FROM characters LEFT JOIN covered USING (mail_id, place)
    GROUP BY mail_id
)
SELECT mail_id, coalesce(redacted, text) AS redacted, coalesce(n_masked, 0) AS n_masked
FROM emails LEFT JOIN masked USING (mail_id)
