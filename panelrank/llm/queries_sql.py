"""DuckDB reference queries for the corpus jobs whose results can be expressed exactly in SQL."""

_LOWER_CASE = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

# DuckDB has no built-in crc32; register zlib.crc32 as a UDF with that name first.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
    FROM (SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, {_WHITESPACE_SPLIT_WORDS} AS words
          FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
corpus AS (SELECT sum(c)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY doc_id, held_out, train_tokens
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
),
windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[n:n + size - 1], ' ')
            FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[n:n + size - 1], ' ')
            FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 4], ' ')
        FOR n IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""

BEST_DOCUMENTS = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents)
    GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counts),
gains AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
        1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms)) AS saturated,
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * saturated AS gain
    FROM counts, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark)
    JOIN gains USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

_NEAREST_CENTROID_CTE = """nearest_{0} AS MATERIALIZED (
    SELECT vec_id, label, part, point, entry,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centre)])
            AS distance
    FROM points JOIN entries_{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)""".format

_UPDATE_CENTROIDS_CTE = """entries_{1} AS MATERIALIZED (
    SELECT part, entry, coalesce(list(mean ORDER BY place) FILTER (place > 0), centre) AS centre
    FROM entries_{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(point[place]) / count(*))::BIGINT AS mean
        FROM (SELECT *, generate_subscripts(point, 1) AS place FROM nearest_{0})
        GROUP BY part, entry, place
    ) USING (part, entry)
    GROUP BY part, entry, entries_{0}.centre
)""".format

# Assumes all vectors have the same length and that it is a multiple of four.
EMBEDDING_CODES = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, label, part,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding[part * width + 1:(part + 1) * width]]
            AS point
    FROM (SELECT *, len(embedding) // 4 AS width, unnest(range(4)) AS part FROM embeddings)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
entries_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM points QUALIFY entry < 256
),
{", ".join(f"{_NEAREST_CENTROID_CTE(n)}, {_UPDATE_CENTROIDS_CTE(n, n + 1)}" for n in range(4))},
{_NEAREST_CENTROID_CTE(4)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM entries_4) AS codebooks_sha256
FROM nearest_4
GROUP BY vec_id, label
"""

MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WHITESPACE_SPLIT_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER onward - 0.5 * sum(source_size) OVER ())
        / sum(weight) OVER onward AS words_per_weight
    FROM sources
    WINDOW onward AS (ORDER BY source_size / weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(words_per_weight) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
