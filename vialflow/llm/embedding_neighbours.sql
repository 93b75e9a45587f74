WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
distance AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           sqrt(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: (p[1] - p[2]) ^ 2)))
               AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM distance QUALIFY rank <= 10
