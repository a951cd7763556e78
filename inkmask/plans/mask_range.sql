-- Each reported person masked, with twenty characters on either side (DuckDB).
SELECT DISTINCT mail_id, start_char, end_char,
       right(left(text, start_char), 20)
           || repeat('█', least(end_char, length(text)) - start_char)
           || substring(text, end_char::BIGINT + 1, 20) AS preview
FROM model_entities JOIN emails USING (mail_id)
WHERE label = 'PERSON' AND 0 <= start_char AND start_char < end_char AND start_char < length(text)
