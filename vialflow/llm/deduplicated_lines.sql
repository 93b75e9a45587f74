WITH line AS (
    SELECT row_number() OVER (ORDER BY doc_id, number) AS place, doc_id, content,
           list_distinct(regexp_extract_all(content, '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, unnest(parts) AS content, unnest(range(len(parts))) AS number
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
),
member AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM line
),
removed AS (
    SELECT DISTINCT a.place, true AS goes
    FROM member a JOIN member b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, a.size, b.place, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(place) AS n_lines, count(goes) AS n_removed, CASE WHEN count(place) > 0
    THEN coalesce(string_agg(content, chr(10) ORDER BY place) FILTER (goes IS NULL), '') END AS text
FROM documents LEFT JOIN line USING (doc_id) LEFT JOIN removed USING (place) GROUP BY doc_id
