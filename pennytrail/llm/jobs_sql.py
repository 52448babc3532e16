"""Equivalent DuckDB queries for the jobs in `llm.jobs` that can be expressed in SQL."""

from pennytrail.llm.decontamination import WORD_CHARS, UNSPACED_SCRIPT_RANGES

BENCHMARK_LEAKS = rf"""
WITH texts AS (
    SELECT DISTINCT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT DISTINCT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        regexp_replace(lower(text), '([{UNSPACED_SCRIPT_RANGES}])', ' \1 ', 'g'), '[{WORD_CHARS}]+') AS words
    FROM texts),
widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS shingle
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 5)),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, n::INT AS n_shingles, count(*)::INT AS n_shared,
    count(*) / n AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n
HAVING containment >= 0.8"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
              lambda i: words[i:i + size - 1])) AS words
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL HAVING f >= 30),
scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1),
inside AS (
    SELECT lang, words[i:j] AS words, max(f) AS longer
    FROM counts, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM scored)
JOIN totals USING (lang) LEFT JOIN inside USING (lang, words)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000"""

EXACT_TOP_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (SELECT query.vec_id AS query_id, other.vec_id,
          list_dot_product(query.vector, other.vector)::BIGINT AS score
      FROM vectors query, vectors other
      WHERE query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id)
QUALIFY rank <= 20"""
