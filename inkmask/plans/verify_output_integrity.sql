-- Whether each released copy is its original with only some characters masked (DuckDB).
WITH copies AS (
    SELECT release_id, r.mail_id, e.mail_id IS NOT NULL AS is_known, r.text AS released, e.text AS original
    FROM legacy_outputs AS r LEFT JOIN emails AS e ON r.mail_id = e.mail_id
), characters AS (
    SELECT release_id, unnest(string_split(released, '')) AS shown, unnest(string_split(original, '')) AS written,
           unnest(range(length(released))) AS place
    FROM copies WHERE released <> '' AND original <> ''
), faults AS (
    SELECT release_id, min(place)::INT AS first_bad_char
    FROM characters WHERE shown <> written AND shown <> '█'
    GROUP BY release_id
)
SELECT release_id, mail_id,
       CASE WHEN NOT is_known THEN 'no_source'
            WHEN released IS NULL OR original IS NULL THEN 'null_text'
            WHEN length(released) <> length(original) THEN 'wrong_length'
            WHEN first_bad_char IS NOT NULL THEN 'altered'
            WHEN released = original THEN 'unmasked'
            ELSE 'ok' END AS status,
       first_bad_char
FROM copies LEFT JOIN faults USING (release_id)
