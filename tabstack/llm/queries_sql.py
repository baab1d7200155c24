"""DuckDB reference SQL for some of the queries in :mod:`tabstack.llm.queries`."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT doc_id, source, text, row_number() OVER () AS page,
        count(*) OVER (PARTITION BY source) AS total, string_split(text, chr(10)) AS lines
    FROM documents
), repeated AS (
    SELECT source, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT source, page, total, unnest(lines) AS line FROM pages)
    GROUP BY source, total, bare
    HAVING bare <> '' AND count(DISTINCT page) >= 5 AND count(DISTINCT page) / total > 0.02
), cleaned AS (
    SELECT *, list_filter(
        lines, lambda it: list_contains(of_source, trim(it, ' ' || chr(9) || chr(13))) IS NOT TRUE
    ) AS kept
    FROM pages
    LEFT JOIN (SELECT source, list(bare) AS of_source FROM repeated GROUP BY source) USING (source)
)
SELECT doc_id, source,
    CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
    coalesce(len(lines) - len(kept), 0)::INT AS n_lines_removed
FROM cleaned
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""
