"""Independent DuckDB reference queries for the results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents"

TOP_INNER_PRODUCTS = """
WITH rounded AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM rounded q JOIN rounded c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS ({_WORDS}), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0]
    ) AS shingles
    FROM words
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept, count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

# Expects a ``folds`` table with doc_id and held_out. A space is used as the end-of-text token
# because it cannot collide with a word.
UNIGRAM_SCORES = f"""
WITH words AS ({_WORDS}), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(w, ' ')) AS token
    FROM words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10(coalesce(c, 0) + 1))
           - count(*) * (SELECT log10(coalesce(sum(c), 0) + count(*) + 1) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
