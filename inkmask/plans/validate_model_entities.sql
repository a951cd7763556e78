-- Each distinct stored entity checked against its mail (DuckDB).
SELECT mail_id, start_char, end_char, label, surface, count(*) AS n_rows,
       CASE WHEN text IS NULL THEN 'no_text'
            WHEN start_char IS NULL OR end_char IS NULL OR label IS NULL OR surface IS NULL THEN 'missing_field'
            WHEN start_char < 0 OR start_char >= end_char OR end_char > length(text) THEN 'bad_range'
            WHEN surface <> text[start_char + 1:end_char] THEN 'surface_mismatch'
            ELSE 'ok' END AS status
FROM model_entities LEFT JOIN emails USING (mail_id)
GROUP BY ALL
