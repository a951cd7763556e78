-- The sensitive lexicon terms inside each name candidate, found once per distinct candidate (DuckDB).
-- Its patterns know only ASCII spaces and word boundaries, so a same-length ASCII image is scanned for candidates.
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
), candidates AS (
    SELECT mail_id,
           (sum(length(gap) + length(hit)) OVER (PARTITION BY mail_id ORDER BY place) - length(hit))::INT
               AS candidate_start,
           substring(text, candidate_start + 1, length(hit)) AS phrase
    FROM matches
), phrases AS (
    SELECT DISTINCT phrase, regexp_extract_all(phrase, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS runs FROM candidates
), stretches AS (
    -- A candidate begins with a word, so its words are the runs at odd places.
    SELECT phrase, coalesce(length(array_to_string(runs[1:low - 1], '')), 0)::INT AS start_char,
           array_to_string(runs[low:high], '') AS term
    FROM phrases, range(1, len(runs) + 1, 2) AS lows (low), range(1, len(runs) + 1, 2) AS highs (high)
    WHERE low <= high
), queues AS (
    SELECT phrase,
           list([{start_char: start_char, end_char: start_char + length(term)::INT, label: label, surface: term}]
                ORDER BY length(term) DESC, start_char, label) AS queue
    FROM stretches JOIN (SELECT DISTINCT term, label FROM lexicon WHERE tier IN (1, 3) AND label NOTNULL) USING (term)
    GROUP BY phrase
), answers AS (
    SELECT phrase, unnest(list_reduce(queue, lambda kept, next: if(
        len(list_filter(kept, lambda k: k.start_char < next[1].end_char AND next[1].start_char < k.end_char)) = 0,
        kept || next, kept)), recursive := true)
    FROM queues
)
SELECT mail_id, candidate_start, candidate_start + start_char AS start_char, candidate_start + end_char AS end_char,
       label, surface
FROM candidates JOIN answers USING (phrase)
WHERE label IN ('PERSON', 'DATE', 'PHONE', 'ADDRESS', 'GPE', 'FAC', 'LOC')
