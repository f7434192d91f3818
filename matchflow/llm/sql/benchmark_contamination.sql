WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n + 1:n + 10], ' ')
                   FOR n IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM worded WHERE NOT is_document AND len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + width], ' ')
                   FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE is_document
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word_no
    FROM document_windows JOIN item_windows USING (phrase, width)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_document
