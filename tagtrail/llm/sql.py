"""DuckDB SQL reference implementations of some of the corpus queries. They are not designed to scale."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CHAT_PERSPECTIVES = """
WITH messages AS (
    SELECT conv_id, coalesce(role, 'unknown') AS speaker,
        replace(replace(coalesce(text, ''), '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>') AS content,
        row_number() OVER (
            PARTITION BY conv_id ORDER BY turn NULLS LAST, coalesce(role, 'unknown'), coalesce(text, '')
        ) - 1 AS place
    FROM conversations
), seen AS (
    SELECT conv_id, perspective, (place // 512)::INT AS part, place, speaker = perspective AS is_own,
        '<|im_start|>' || CASE speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
            ELSE 'user name=' || speaker END || chr(10) || content || '<|im_end|>' || chr(10) AS line,
        length(content || '<|im_end|>') AS n_chars
    FROM messages
    JOIN (SELECT DISTINCT conv_id, speaker AS perspective FROM messages WHERE speaker <> 'system') USING (conv_id)
), located AS (
    SELECT *, sum(length(line)) OVER (PARTITION BY conv_id, perspective, part ORDER BY place) - 1 AS ends_at FROM seen
)
SELECT conv_id, perspective, part, count(*)::INT AS n_messages, string_agg(line, '' ORDER BY place) AS text,
    coalesce(string_agg((ends_at - n_chars) || ':' || ends_at, ',' ORDER BY place) FILTER (is_own), '') AS mask,
    coalesce(sum(n_chars) FILTER (is_own), 0)::BIGINT AS n_trained_chars
FROM located
GROUP BY conv_id, perspective, part
"""

HIGHEST_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) > 0 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
