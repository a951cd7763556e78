-- Every mail with each reported sensitive string masked wherever it occurs, in order of first report (DuckDB).
WITH reported AS (
    SELECT mail_id, surface, min(start_char) AS first_start
    FROM model_entities
    WHERE label IN ('PERSON', 'DATE', 'PHONE', 'ADDRESS', 'GPE', 'FAC', 'LOC') AND surface <> ''
    GROUP BY mail_id, surface
), ordered AS (
    SELECT mail_id, list(surface ORDER BY first_start NULLS LAST, surface) AS surfaces FROM reported GROUP BY mail_id
)
SELECT mail_id,
       list_reduce(coalesce(surfaces, []),
                   lambda masked, s: replace(masked, s, repeat('█', length(s))), text) AS redacted,
       coalesce(len(surfaces), 0) AS n_values
FROM emails LEFT JOIN ordered USING (mail_id)
