-- Sensitive terms of the first tier of the lexicon and the directory, without overlaps (DuckDB).
WITH terms AS (
    SELECT DISTINCT term, label, len(regexp_extract_all(term, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')) AS n_runs
    FROM (SELECT term, label, tier FROM lexicon UNION ALL FROM directory_terms)
    WHERE tier = 1 AND label IN ('PERSON', 'DATE', 'PHONE', 'ADDRESS', 'GPE', 'FAC', 'LOC')
      AND regexp_matches(term, '^[\p{L}\p{N}]') AND regexp_matches(term, '[\p{L}\p{N}]$')
), runs AS (
    SELECT mail_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (SELECT mail_id, regexp_extract_all(text, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS runs FROM emails)
), starts AS (
    SELECT mail_id, (sum(length(run)) OVER in_order - length(run))::INT AS start_char,
           list(run) OVER (in_order ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(n_runs), 0) FROM terms) FOLLOWING)
               AS ahead
    FROM runs
    WINDOW in_order AS (PARTITION BY mail_id ORDER BY place)
), stretches AS (
    SELECT mail_id, start_char, array_to_string(ahead[1:n_runs], '') AS term
    FROM starts, (SELECT DISTINCT n_runs FROM terms)
    WHERE n_runs <= len(ahead)
), queues AS (
    SELECT mail_id,
           list([{start_char: start_char, end_char: start_char + length(term)::INT, label: label, surface: term}]
                ORDER BY length(term) DESC, start_char, label) AS queue
    FROM stretches JOIN terms USING (term)
    GROUP BY mail_id
)
SELECT mail_id, unnest(list_reduce(queue, lambda kept, next: if(
           len(list_filter(kept, lambda k: k.start_char < next[1].end_char AND next[1].start_char < k.end_char)) = 0,
           kept || next, kept)), recursive := true)
FROM queues
