WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_window AS (
    SELECT id AS item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: words[i : i + width - 1])) AS passage
    FROM (SELECT *, least(13, len(words)) AS width FROM worded WHERE is_item AND len(words) > 0)
),
document_window AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: words[i : i + width - 1])) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM item_window) ON width <= len(words) WHERE NOT is_item
),
hit AS (
    SELECT id, count(DISTINCT word) AS hits,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM document_window JOIN item_window USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits >= len(words), false) AS contaminated
FROM worded LEFT JOIN hit USING (id) WHERE NOT is_item
