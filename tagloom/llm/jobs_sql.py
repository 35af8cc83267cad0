"""DuckDB reference queries for the corpus jobs' exactly specified columns, over views named after the tables.

The queries favour simplicity and assume small tables with unique, non-null ids.
"""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_DELIMITED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
)
# DuckDB has no CRC-32 function, so compute it bit by bit over the id's characters using the reflected polynomial.
_ID_BITS = "flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')])"
_CRC_STEP = f"lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * {0xEDB88320})"
_ID_CRC32 = f"xor(list_reduce(list_prepend({0xFFFFFFFF}, {_ID_BITS}), {_CRC_STEP}), {0xFFFFFFFF})"

LICENCE_FAMILY_NAMES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run, '') AS passage
    FROM placed WINDOW run AS (PARTITION BY doc_id ORDER BY place)
),
names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM ahead JOIN names ON starts_with(passage, phrase || ' ') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM passages JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word, len(words) AS n_words FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed WHERE next_word IS NOT NULL OR n_words = 1
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT own.doc_id AS one, other.doc_id AS another, count(*) AS n
    FROM shingles own JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, another FROM shared JOIN sizes own ON own.doc_id = one JOIN sizes other ON other.doc_id = another
    WHERE 100 * shared.n >= 80 * (own.n + other.n - shared.n)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, another FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32} % 5 = 1 AS held_out, unnest(list_append({_WHITESPACE_DELIMITED_WORDS}, '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS n_all, n_all + 0.5 * (count(*) + 1) AS smoothed FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT n_all FROM totals) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (SELECT smoothed FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
occurrences AS (
    SELECT lang,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
free AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts own
    WHERE NOT EXISTS (
        FROM counts longer
        WHERE longer.lang = own.lang AND longer.a >= own.a AND longer.phrase <> own.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
weakest AS (
    SELECT free.lang, free.phrase, free.a, head.a AS l, rest.a AS r, n,
           (1000::HUGEINT * free.a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM free JOIN totals USING (lang)
    JOIN counts head ON head.lang = free.lang AND head.words = free.words[:k]
    JOIN counts rest ON rest.lang = free.lang AND rest.words = free.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY free.lang, free.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest QUALIFY rank <= 2000
"""

REPEATED_PASSAGE_CUTS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
places AS (SELECT doc_id, bytes, n_bytes, unnest(range(1, n_bytes + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, bytes[place:place + 49] AS passage FROM places),
repeats AS (
    SELECT doc_id, place, hex(passage[1:1]) AS byte,
           octet_length(passage) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
),
marks AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM repeats
),
edges AS (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS goes_on FROM marks),
cuts AS (
    SELECT doc_id, count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (is_removed AND NOT goes_on) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM edges GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc_id)
"""
