WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i : i + 3], ' '))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words FROM documents)
),
member AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
),
link AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM member a JOIN member b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN link l ON l.doc_id = r.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
