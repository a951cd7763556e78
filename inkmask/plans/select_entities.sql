-- The stored entities and token tags whose label their mailbox's policy selects (DuckDB).
WITH spans AS (
    SELECT mail_id, mailbox, 'entity' AS origin, start_char, end_char, label FROM model_entities
    UNION ALL
    SELECT mail_id, mailbox, 'token', start_char, end_char, label FROM token_tags
)
SELECT mail_id, origin, start_char, end_char, label
FROM spans LEFT JOIN mailbox_policies AS policy ON spans.mailbox = policy.mailbox
WHERE list_contains(extra_labels, label)
   OR (policy.mailbox IS NULL OR mask_names) AND label IN ('PERSON', 'B-PER', 'I-PER')
   OR (policy.mailbox IS NULL OR mask_dates) AND label = 'DATE'
   OR (policy.mailbox IS NULL OR mask_phones) AND label = 'PHONE'
   OR (policy.mailbox IS NULL OR mask_address) AND label IN ('ADDRESS', 'GPE', 'FAC', 'LOC', 'B-LOC', 'I-LOC')
