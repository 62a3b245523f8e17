WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS fixed
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, item.vec_id,
           list_inner_product(query.fixed, item.fixed)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM products
QUALIFY rank <= 10
