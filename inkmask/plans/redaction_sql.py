"""The results of the redaction passes as DuckDB statements over the archive's tables, to hold the jobs against."""

from __future__ import annotations

from string import Template

# A recursive query with one step per pass. ``outcomes`` has each mail's ``redacted`` text, ``entities`` and ``tokens``.
# DuckDB's patterns know only ASCII digits, spaces and word boundaries, so rules scan a same-length ASCII image.
_PASSES_TEMPLATE = Template(r"""
WITH RECURSIVE passes AS (
    SELECT generate_subscripts(names, 1) AS step, unnest(names) AS pass FROM (SELECT $passes AS names)
), months (month) AS (
    VALUES ('(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t(?:ember)?)?'
            || '|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)')
), rules (pass, priority, label, other_digit, pattern) AS (
    SELECT 'entities', 0, 'PHONE', '0', '(?:\+\d[ -]?|\b\d-)?'
        || '(?:\(?\b\d{3}\) *\d{3}-|\b\d{3}-\d{3}-|\b\d{3}\.\d{3}\.|\b\d{3}\s+\d{3}\s+)\d{4}\b'
    UNION ALL SELECT 'entities', 0, 'DATE', '0', replace('(?i)\b(?:\d{1,2} M \d{4}|M\.? \d{1,2}, \d{4}|M/\d{2}/\d{4}'
        || '|\d{2}/\d{2}/(?:\d{4}|\d{2})|\d{2}\.\d{2}\.\d{4}|M\.? \d{1,2})\b', 'M', month) FROM months
    UNION ALL SELECT 'entities', 1, 'DATE', '_', '(?i)\b(?:(?:mon|tues|wednes|thurs|fri|satur|sun|to|yester)day'
        || '|tomorrow|(?:this|next|last) (?:week|month|year)|(?:19|20)\d\d)\b'
    UNION ALL SELECT 'names', NULL, NULL, '_',
        '\b(?:[A-Z][a-z]+,?\s)?[A-Z][a-z]*\.?(?:\s|\s?[A-Z]-)?[A-Z]?[a-z]*\.?\b'
), terms AS MATERIALIZED (
    SELECT DISTINCT pass, $spelling AS spelling, label
    FROM ($lexicon), passes
    WHERE regexp_full_match(term, '(?s)[\p{L}\p{N}](.*[\p{L}\p{N}])?') AND label IS NOT NULL AND CASE pass
        WHEN 'entities' THEN tier = 1
        WHEN 'tokens' THEN tier IN (1, 2) AND label IN ('PERSON', 'GPE', 'LOC', 'FAC')
        ELSE tier IN (1, 3) END
), lengths AS MATERIALIZED (
    SELECT unnest(range(1, max(len(regexp_extract_all(spelling, $run))) + 1, 2)) AS n_runs FROM terms
), states (mail_id, step, text, entities, tokens) AS (
    SELECT mail_id, 1, text, []::$spans, []::$spans FROM emails
    UNION ALL (WITH inputs AS MATERIALIZED (
        FROM states JOIN passes USING (step)
    ), images AS (
        SELECT mail_id, priority, label, pattern,
               regexp_replace(regexp_replace(regexp_replace(if(label = 'DATE', translate(text, $folded, 'iisk'), text),
                   '[^\P{Nd}0-9]', other_digit, 'g'),
                   '[^\P{L}A-Za-z]|[^\P{N}0-9]', '_', 'g'),
                   '[^\P{Z} ]|[\x0b\x1c-\x1f\x85]', chr(9), 'g') AS image
        FROM inputs JOIN rules USING (pass)
    ), hits AS (
        SELECT mail_id, priority, label, pattern, unnest(hits) AS hit, unnest(gaps[1:len(hits)]) AS gap,
               generate_subscripts(hits, 1) AS place
        FROM (SELECT *, regexp_extract_all(image, pattern) AS hits, regexp_split_to_array(image, pattern) AS gaps
              FROM images)
    ), matches AS MATERIALIZED (
        SELECT mail_id, priority, label,
               sum(length(gap || hit)) OVER (PARTITION BY mail_id, pattern ORDER BY place)::INT AS end_char,
               end_char - length(hit) AS start_char
        FROM hits
    ), runs AS MATERIALIZED (
        SELECT mail_id, pass, place, run, sum(length(run)) OVER (PARTITION BY mail_id ORDER BY place)::INT AS end_char,
               end_char - length(run) AS start_char, regexp_matches(run, '^[\p{L}\p{N}]') AS is_word,
               list(run) OVER (PARTITION BY mail_id ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(n_runs), 0) FROM lengths) FOLLOWING) AS ahead
        FROM (SELECT mail_id, pass, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
              FROM (SELECT mail_id, pass, regexp_extract_all(text, $run) AS runs FROM inputs))
    ), occurrences AS (
        SELECT mail_id, pass, 1 AS priority, label, start_char + length(term) AS end_char, start_char
        FROM (SELECT mail_id, pass, start_char, array_to_string(ahead[1:n_runs], '') AS term, $spelling AS spelling
              FROM runs, lengths WHERE is_word AND n_runs <= len(ahead))
        JOIN terms USING (pass, spelling)
    ), contenders AS (
        FROM matches WHERE label IS NOT NULL
        UNION ALL
        SELECT * EXCLUDE pass FROM occurrences AS term
        WHERE pass != 'names' OR EXISTS (
            FROM matches AS candidate WHERE candidate.mail_id = term.mail_id
                AND candidate.start_char <= term.start_char AND term.end_char <= candidate.end_char)
    ), winners AS (
        SELECT mail_id, unnest(list_reduce(queue, lambda kept, next: if(
            len(list_filter(kept, lambda k: k.start_char < next[1].end_char AND next[1].start_char < k.end_char)) = 0,
            kept || next, kept)), recursive := true)
        FROM (SELECT mail_id, list([{start_char: start_char, end_char: end_char, label: label}]
                                   ORDER BY priority, start_char - end_char, start_char, label) AS queue
              FROM contenders GROUP BY mail_id)
    ), selected AS (
        SELECT winners.* FROM winners JOIN inputs USING (mail_id)
        WHERE pass != 'tokens' AND label IN ('PERSON', 'DATE', 'PHONE', 'ADDRESS', 'GPE', 'FAC', 'LOC')
        UNION ALL
        SELECT mail_id, word.start_char, word.end_char,
               if(word.start_char = name.start_char, 'B-', 'I-') || if(label = 'PERSON', 'PER', 'LOC')
        FROM winners AS name JOIN runs AS word USING (mail_id)
        WHERE pass = 'tokens' AND is_word AND name.start_char <= word.start_char AND word.end_char <= name.end_char
    ), found AS (
        SELECT inputs.*, coalesce(spans, []) AS spans
        FROM inputs LEFT JOIN (
            SELECT mail_id, list((start_char, end_char, label) ORDER BY start_char)::$spans AS spans
            FROM selected GROUP BY mail_id
        ) USING (mail_id)
    )
    SELECT mail_id, step + 1,
           CASE WHEN pass = 'tokens'
               THEN array_to_string([
                   text[coalesce(spans[n - 1].end_char, 0) + 1:span.start_char]
                   || repeat('█', span.end_char - span.start_char) FOR span, n IN spans
               ] || [''], '') || text[coalesce(spans[-1].end_char, 0) + 1:]
               ELSE list_reduce(
                   list_filter(surfaces, lambda surface, n: list_position(surfaces, surface) = n),
                   lambda masked, surface: replace(masked, surface, repeat('█', length(surface))), text)
           END,
           if(pass = 'entities', spans, entities), if(pass = 'tokens', spans, tokens)
    FROM (SELECT *, [text[span.start_char + 1:span.end_char] FOR span IN spans] AS surfaces FROM found))
), outcomes AS (
    SELECT mail_id, text AS redacted, entities, tokens, len(entities) AS n_entities, len(tokens) AS n_tokens
    FROM states WHERE step > (SELECT count(*) FROM passes)
)
""").safe_substitute(
    run=r"'[\p{L}\p{N}]+|[^\p{L}\p{N}]+'",
    spans="STRUCT(start_char INT, end_char INT, label VARCHAR)[]",
    # The letters beyond ASCII that match i, s and k in any case.
    folded="'\u0130\u0131\u017f\u212a'",
    # DuckDB's lower case knows neither the dot of a Turkish capital I nor the final sigma.
    spelling=r"""if(pass = 'tokens', lower(regexp_replace(
        replace(term, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|\z)', '\1ς\2', 'g')), term)""",
)


def _build_passes_cte(*passes: str, lexicon: str = "FROM lexicon") -> str:
    return Template(_PASSES_TEMPLATE).substitute(
        passes=list(passes or ("entities", "tokens", "names")), lexicon=lexicon
    )


_SELECT_WITH_COUNTS = "SELECT mail_id, redacted, n_entities, n_tokens FROM outcomes"

TOKEN_TAGS_SQL = f"""{_build_passes_cte("tokens")}
    SELECT mail_id, tag.*, text[tag.start_char + 1:tag.end_char] AS surface
    FROM (SELECT mail_id, unnest(tokens) AS tag FROM outcomes) JOIN emails USING (mail_id)"""
ENTITIES_MASKED_SQL = (
    _build_passes_cte("entities") + "SELECT mail_id, redacted, n_entities FROM outcomes"
)
TOKENS_MASKED_SQL = (
    _build_passes_cte("tokens") + "SELECT mail_id, redacted, n_tokens FROM outcomes"
)
NAMES_MASKED_SQL = _build_passes_cte("names") + "SELECT mail_id, redacted FROM outcomes"
REDACTED_MAILS_SQL = _build_passes_cte() + _SELECT_WITH_COUNTS
REDACTED_WITH_DIRECTORY_SQL = (
    _build_passes_cte(lexicon="FROM lexicon UNION ALL BY NAME FROM directory_terms")
    + _SELECT_WITH_COUNTS
)
STATISTICS_BLOCKS_SQL = rf"""{_build_passes_cte()}
    SELECT mail_id,
           'out/' || regexp_replace(split_part(path, '/', -1), '(?s)^(.+)\.[^.]+$', '\1') || '.censored' AS out_path,
           array_to_string(['File: ' || out_path] || [
               format('{{}}: {{}} occurrences', label, len(list_filter(labels, lambda other: other = label)))
               FOR label, n IN labels IF list_position(labels, label) = n
           ] || [''], chr(10)) AS report
    FROM (SELECT mail_id, [span.label FOR span IN entities || tokens] AS labels FROM outcomes)
    JOIN emails USING (mail_id)"""
