"""Brute-force DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"

# DuckDB has no CRC-32 function, so the holdout split comes from a `folds` table (doc_id, held_out).
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_TOKENS_SQL}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = min(doc_id) OVER alike AS kept, sha256(text) AS text_sha256
FROM texts WINDOW alike AS (PARTITION BY text)"""

NAMED_LICENSES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
steps AS (SELECT label, len(phrase) AS size, unnest(phrase) AS word, unnest(range(len(phrase))) AS step FROM phrases),
places AS (
    SELECT doc_id, label, place - step AS start FROM words JOIN steps USING (word)
    GROUP BY doc_id, label, start, size HAVING count(*) = size
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM texts
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id"""

EMBEDDING_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reach GROUP BY vec_id"""
