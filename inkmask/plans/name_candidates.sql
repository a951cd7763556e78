-- Capitalised runs that might be names, with their offsets (DuckDB).
-- Its patterns know only ASCII spaces and word boundaries, so a same-length ASCII image is scanned.
WITH images AS (
    SELECT mail_id, text,
           regexp_replace(regexp_replace(text,
               '[^\P{L}A-Za-z]|\p{N}', '_', 'g'),
               '\p{Z}|[\x0b\x1c-\x1f\x85]', ' ', 'g') AS image,
           '\b(?:[A-Z][a-z]+,?\s)?[A-Z][a-z]*\.?(?:\s|\s?[A-Z]-)?[A-Z]?[a-z]*\.?\b' AS pattern
    FROM emails
), matches AS (
    SELECT mail_id, text, unnest(hits) AS hit, unnest(gaps[1:len(hits)]) AS gap, generate_subscripts(hits, 1) AS place
    FROM (SELECT *, regexp_extract_all(image, pattern) AS hits, regexp_split_to_array(image, pattern) AS gaps
          FROM images)
), ends AS (
    SELECT *, sum(length(gap) + length(hit)) OVER (PARTITION BY mail_id ORDER BY place)::INT AS end_char FROM matches
)
SELECT mail_id, (end_char - length(hit))::INT AS start_char, end_char,
       substring(text, end_char - length(hit) + 1, length(hit)) AS surface
FROM ends
