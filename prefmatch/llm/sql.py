"""Brute-force DuckDB SQL reference implementations of the corpus queries, run against the input tables.

Columns that depend on a model or on random sampling are omitted.
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The level if all sources that fill up before this one are full. The true level is the highest of them.
    SELECT (sum(b.source_size) - sum(IF(is_full, 3 * b.source_size, 0))) / sum(IF(is_full, 0, b.weight)) AS level
    FROM sources a, sources b, LATERAL (SELECT b.source_size * a.weight < a.source_size * b.weight AS is_full)
    GROUP BY a.source
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

TEXT_COUNTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT serial, place,
           list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT serial, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
), repeated AS (
    SELECT serial, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY serial, run) > 1),
         range(8) steps(step)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (serial)
"""

PAGE_RECORDS = """
WITH digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       IF(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
       IF(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM digested
"""

LICENSE_PHRASES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), runs AS (
    SELECT serial, place - 1 AS start, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, '') AS run
    FROM (SELECT serial, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW w AS (PARTITION BY serial ORDER BY place)
), found AS (
    SELECT serial, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS names
    FROM runs
    JOIN (VALUES ('mit license ', 'mit'), ('apache license ', 'apache'), ('general public license ', 'gpl'))
        phrases(phrase, label) ON starts_with(run, phrase)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(names, '') AS base_labels
FROM split LEFT JOIN found USING (serial)
"""

WORD_PAIR_COMPONENTS = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT serial, concat_ws(' ', word, lead(word) OVER w) AS shingle
    FROM (SELECT serial, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW w AS (PARTITION BY serial ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER w IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT serial, doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (serial) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM (SELECT x.serial, y.serial, count(*) FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        shared(one, two, n)
    JOIN sizes a ON a.serial = one
    JOIN sizes b ON b.serial = two
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(node, other) AS (
    SELECT node, other FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
)
SELECT doc_id, n_shingles, coalesce((SELECT min(other) FROM reached WHERE node = doc_id), doc_id) AS component_id,
       NOT EXISTS (SELECT 1 FROM reached WHERE node = doc_id AND other < node) AS kept
FROM sizes
"""

NEAREST_VECTORS = """
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id)::INT AS rank,
       v.vec_id, score
FROM embeddings q, embeddings v,
     LATERAL (SELECT list_inner_product(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score)
WHERE q.vec_id % 20 = 0 AND v.vec_id <> q.vec_id
QUALIFY rank <= 20
"""
