-- Each run of blocks in a released copy, with the original text under it (DuckDB).
WITH characters AS (
    SELECT release_id, unnest(string_split(r.text, '')) AS shown, unnest(string_split(e.text, '')) AS written,
           unnest(range(length(r.text))) AS place
    FROM legacy_outputs AS r JOIN emails AS e USING (mail_id)
    WHERE length(r.text) = length(e.text)
), blocks AS (
    SELECT *, place - row_number() OVER (PARTITION BY release_id ORDER BY place) AS run
    FROM characters WHERE shown = '█'
)
SELECT release_id, min(place)::INT AS start_char, (max(place) + 1)::INT AS end_char,
       string_agg(written, '' ORDER BY place) AS original
FROM blocks
GROUP BY release_id, run
