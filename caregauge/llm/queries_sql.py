"""DuckDB reference SQL that the tests compare the Spark queries against, for results expressible in SQL."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM split),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

REPETITION_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL_TEMPLATE.format("text")} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS gram,
        unnest(range(1, len(words) - 1)) AS i
    FROM split),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS word_no FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

BASE_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM split),
places AS (
    SELECT doc_id, i, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        END AS found
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY i) QUALIFY found IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(i) AS n_base, min(i) AS first_word, max(i) AS last_word,
    coalesce(string_agg(DISTINCT found, ',' ORDER BY found), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(words)
"""

_NORMALIZED_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM split, (SELECT DISTINCT size FROM items)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""
