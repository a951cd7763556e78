-- Where and when each reported person is mentioned (DuckDB).
-- Its lower case maps one character to one, so the dotted capital I and the final sigma are mapped first.
WITH mentions AS (
    SELECT DISTINCT mail_id, start_char, end_char, surface,
           lower(regexp_replace(replace(surface, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS lowered,
           trim(regexp_replace(lowered, '[ \t\r\n\xa0]+', ' ', 'g'), ' ') AS person
    FROM model_entities WHERE label = 'PERSON'
)
SELECT person, count(*) AS n_mentions, count(DISTINCT mail_id) AS n_mails, count(DISTINCT mailbox) AS n_mailboxes,
       min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM mentions JOIN emails USING (mail_id)
WHERE person <> ''
GROUP BY person
