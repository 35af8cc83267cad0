"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries are direct, brute-force implementations of the definitions, so that they validate the
Spark jobs independently. They expect one view per input table.
"""

from html.entities import html5

_LABEL_CELLS = ", ".join(f"label_{n}" for n in range(1, 13))

DOCS = f"""
docs AS (
    SELECT *, list_sort(list_distinct(label_cells)) AS label_set
    FROM (SELECT *, list_filter([{_LABEL_CELLS}], lambda cell: cell IS NOT NULL) AS label_cells FROM labelled_docs)
),
holders AS (SELECT row_id, unnest(label_set) AS label FROM docs),
dictionary AS (
    SELECT label, count(*) AS n_rows, (row_number() OVER (ORDER BY label) - 1)::INT AS label_idx
    FROM holders GROUP BY label
)"""

CORPORA = """
corpora AS (
    SELECT 'labelled' AS corpus, row_id, unique_id, doc_type, text FROM labelled_docs
    UNION ALL
    SELECT 'unlabelled', row_id, unique_id, doc_type, text FROM unlabelled_docs
)"""

SPLITS = """
splits AS (
    SELECT row_id,
           CASE WHEN row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= (count(*) OVER () + 4) // 5
                THEN 'val' ELSE 'train' END AS split
    FROM labelled_docs
)"""

SPACE = r"\t-\r\x{85}\pZ"
TOKEN = rf"[^{SPACE}]+"
TERM = r"[\pL\pN_]{2,}"

_ATTRIBUTES = """(?:[^>"'']|"[^"]*"|''[^'']*'')*"""
_MARKUP = "|".join(
    [
        *[
            rf"(?i:<{tag}(?:[\s/]{_ATTRIBUTES})?>.*?</{tag}\s*>)"
            for tag in ("script", "style")
        ],
        "<!--.*?-->",
        f"<[A-Za-z/!?]{_ATTRIBUTES}>",
    ]
)
# Each named HTML entity, followed by its replacement text as hex-encoded UTF-8.
_ENTITIES = " ".join(
    f"&{name}{text.encode().hex()}"
    for name, text in html5.items()
    if name.endswith(";")
)

PLAIN_TEXTS = rf"""{CORPORA},
entities AS (
    SELECT split_part(entry, ';', 1) || ';' AS piece, decode(unhex(split_part(entry, ';', 2))) AS named
    FROM unnest(split('{_ENTITIES}', ' ')) AS listed(entry)
),
text_pieces AS (
    SELECT corpus, row_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
    FROM (
        SELECT corpus, row_id, regexp_extract_all(
            array_to_string(list_filter(regexp_split_to_array(text, '(?s){_MARKUP}'), lambda piece: piece <> ''), ' '),
            '&#?[A-Za-z0-9]+;|&|[^&]+') AS pieces
        FROM corpora
    )
),
decoded AS (
    SELECT corpus, row_id, string_agg(
        CASE WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INT)
             WHEN regexp_full_match(piece, '&#[xX][0-9A-Fa-f]+;') THEN chr(('0x' || piece[4:-2])::INT)
             ELSE coalesce(named, piece) END, '' ORDER BY position) AS plain_text
    FROM text_pieces LEFT JOIN entities USING (piece) GROUP BY ALL
),
plain_texts AS (
    SELECT corpora.*, coalesce(plain_text, '') AS plain_text,
           regexp_replace(lower(coalesce(plain_text, '')), '^[{SPACE}]+|[{SPACE}]+$', '', 'g') AS minimal_text
    FROM corpora LEFT JOIN decoded USING (corpus, row_id)
)"""

CLEAN_TEXTS = rf"""{PLAIN_TEXTS},
raw_words AS (
    SELECT corpus, row_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (
        SELECT corpus, row_id, regexp_extract_all(
            regexp_replace(regexp_replace(minimal_text, '(http|www){TOKEN}', '', 'g'), '[^a-z{SPACE}]', '', 'g'),
            '{TOKEN}') AS words
        FROM plain_texts
    )
),
lemmas AS (
    SELECT corpus, row_id, string_agg(coalesce(lemma, word), ' ' ORDER BY position) AS lemmas, count(*) AS n_words
    FROM raw_words LEFT JOIN lemma_forms ON form = word
    WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'clean')
    GROUP BY ALL
),
clean_texts AS (
    SELECT plain_texts.*, coalesce(n_words, 0)::INT AS n_words,
           concat_ws(' ', 'doctype_' || replace(lower(nullif(doc_type, '')), ' ', '_'), lemmas) AS clean_text,
           regexp_extract_all(clean_text, '{TOKEN}') AS tokens
    FROM plain_texts LEFT JOIN lemmas USING (corpus, row_id)
)"""

EMBEDDINGS = rf"""
known_words AS (
    SELECT corpus, row_id, word, count(*) AS n
    FROM (
        SELECT corpus, row_id, unnest(regexp_extract_all(left(minimal_text, 1000), '{TERM}')) AS word FROM plain_texts
    ) SEMI JOIN word_vectors USING (word) GROUP BY ALL
),
vector_cells AS (
    SELECT word, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS position FROM word_vectors
),
embedding_cells AS (
    SELECT corpus, row_id, position, (sum(n * value::DOUBLE) / sum(n))::FLOAT AS value
    FROM known_words JOIN vector_cells USING (word) GROUP BY ALL
),
embeddings AS (
    SELECT *, list_transform(embedding, lambda value: if(norm > 0, value / norm, 0)) AS unit_embedding
    FROM (
        SELECT corpus, row_id, coalesce(n_known, 0)::INT AS n_known, coalesce(norm, 0) AS norm,
               coalesce(mean, list_transform(range(384), lambda position: 0::FLOAT)) AS embedding
        FROM corpora
        LEFT JOIN (SELECT corpus, row_id, sum(n) AS n_known FROM known_words GROUP BY ALL) USING (corpus, row_id)
        LEFT JOIN (
            SELECT corpus, row_id, list(value ORDER BY position) AS mean, sqrt(sum(value::DOUBLE ^ 2)) AS norm
            FROM embedding_cells GROUP BY ALL
        ) USING (corpus, row_id)
    )
)"""

SCORE_CELLS = f"""{DOCS},
usable_scores AS (SELECT DISTINCT run_name, stage, row_id, label, score FROM run_scores WHERE NOT isnan(score)),
run_docs AS (SELECT DISTINCT run_name, stage, row_id, doc_type, label_set FROM run_scores JOIN docs USING (row_id)),
stage_cells AS (
    SELECT run_name, stage, row_id, doc_type, label, list_contains(label_set, label) AS actual, score
    FROM (SELECT * FROM run_docs, dictionary) LEFT JOIN usable_scores USING (run_name, stage, row_id, label)
),
cells AS (SELECT *, coalesce(score > 0, false) AS predicted FROM stage_cells WHERE stage = 'val')"""

CONFUSION = """count(*) FILTER (actual AND predicted) AS tp,
           count(*) FILTER (predicted AND NOT actual) AS fp,
           count(*) FILTER (actual AND NOT predicted) AS fn,
           if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1"""

LABEL_REPORT = """label, tp, fp, fn, n_docs - tp - fp - fn AS tn, tp + fn AS support,
       if(tp > 0, tp / (tp + fp), 0) AS "precision", if(tp > 0, tp / support, 0) AS recall, f1,
       CASE WHEN f1 < 0.3 THEN 'weak' WHEN f1 < 0.6 THEN 'fair' ELSE 'good' END AS band, support < 10 AS unreliable"""


def build_metrics_query(table_name: str, group_keys: str) -> str:
    """Build a query for the total confusion counts and the five evaluation metrics, grouped by `group_keys`.

    The table must also have row_id, label, actual and predicted columns.
    """
    return f"""
    SELECT * FROM (
        SELECT {group_keys}, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn,
               sum(fp + fn) / sum(n) AS hamming_loss,
               if(sum(tp) > 0, sum(2 * tp) / sum(2 * tp + fp + fn), 0) AS f1_micro, avg(f1) AS f1_macro
        FROM (SELECT {group_keys}, label, count(*) AS n, {CONFUSION} FROM {table_name} GROUP BY {group_keys}, label) GROUP BY {group_keys}
    ) JOIN (
        SELECT {group_keys}, count(*) AS n_docs, avg(if(tp > 0, tp / (tp + fp + fn), 0)) AS jaccard,
               avg((fp + fn = 0)::INT) AS exact_match
        FROM (SELECT {group_keys}, row_id, {CONFUSION} FROM {table_name} GROUP BY {group_keys}, row_id) GROUP BY {group_keys}
    ) USING ({group_keys})"""
