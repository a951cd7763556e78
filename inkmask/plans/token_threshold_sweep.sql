-- What each minimum score for the token tagger would keep and lose (DuckDB).
WITH tags AS (
    SELECT mail_id, start_char, end_char, label, coalesce(max(score), 0) AS score
    FROM token_tags
    WHERE label IN ('B-PER', 'I-PER', 'B-LOC', 'I-LOC') AND 0 <= start_char AND start_char < end_char
    GROUP BY ALL
), judged AS (
    SELECT score, unnest(range(0, 100, 10)) AS percent,
           len(list_filter(spans, lambda gold:
               gold.start_char <= start_char AND end_char <= gold.end_char
               AND if(label LIKE '%PER', gold.label = 'PERSON',
                      gold.label IN ('ADDRESS', 'GPE', 'FAC', 'LOC')))) > 0 AS correct
    FROM tags JOIN gold_labels USING (mail_id)
), counts AS (
    SELECT percent::INT AS threshold_pct,
           count(*) FILTER (score >= percent / 100) AS n_kept,
           count(*) FILTER (correct AND score >= percent / 100) AS n_correct,
           count(*) FILTER (correct AND score < percent / 100) AS n_lost
    FROM range(0, 100, 10) AS thresholds(percent) LEFT JOIN judged USING (percent)
    GROUP BY percent
)
SELECT *, n_correct / nullif(n_kept, 0) AS precision FROM counts
