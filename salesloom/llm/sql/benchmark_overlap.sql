WITH split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id AS item_id, size, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE side = 'item' AND len(words) > 0)
),
sized AS (
    SELECT id AS doc_id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
    FROM split
    WHERE side = 'document'
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM sized
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT word_no) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word_no
        FROM stretches JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.doc_id = id
WHERE side = 'document'
