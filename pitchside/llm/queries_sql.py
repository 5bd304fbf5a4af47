"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS stripped
    FROM (
        SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents)
    )
), boilerplate AS (
    SELECT stripped, true AS removed
    FROM (SELECT DISTINCT stripped, source FROM lines WHERE stripped <> '')
    GROUP BY stripped
    HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, count(removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (stripped)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed_lines, 0)::INTEGER AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Matches the exact search (factor 1). A larger pruning factor may miss some of these neighbours.
EXACT_NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT wanted.vec_id AS query_id, other.vec_id, list_cosine_similarity(wanted.vector, other.vector) AS score
    FROM usable AS wanted JOIN usable AS other ON len(wanted.vector) = len(other.vector)
    WHERE wanted.vec_id % 50 = 0 AND wanted.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
