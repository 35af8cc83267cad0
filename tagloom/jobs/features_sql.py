"""DuckDB reference queries for the feature jobs that have exact results."""

from tagloom.jobs.inputs_sql import CLEAN_TEXTS, EMBEDDINGS, PLAIN_TEXTS, SPLITS, TERM


def _tfidf(terms_expr: str, max_terms: int) -> str:
    return f"""{CLEAN_TEXTS}, {SPLITS},
split_docs AS (
    SELECT corpus, row_id, doc_type, if(corpus = 'labelled', split, 'test') AS split,
           regexp_extract_all(clean_text, '{TERM}') AS words
    FROM clean_texts LEFT JOIN splits USING (row_id)
),
counts AS (
    SELECT split, row_id, term, count(*) AS n
    FROM (SELECT split, row_id, unnest({terms_expr}) AS term FROM split_docs) GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, df, total_count,
           ln((1 + (SELECT count(*) FROM splits WHERE split = 'train')) / (1 + df)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS df, sum(n)::BIGINT AS total_count FROM counts WHERE split = 'train'
        GROUP BY term HAVING df >= 2 ORDER BY total_count DESC, term LIMIT {max_terms}
    )
),
tfidf AS (
    SELECT split, row_id, term_idx, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, row_id)) AS weight
    FROM (SELECT *, (1 + ln(n)) * idf AS raw FROM counts JOIN vocabulary USING (term))
),
vectors AS (
    SELECT corpus, split, row_id, doc_type, (SELECT count(*) FROM vocabulary)::INT AS n_terms,
           coalesce(indices, []) AS indices, coalesce(weights, []) AS weights
    FROM split_docs LEFT JOIN (
        SELECT split, row_id, list(term_idx ORDER BY term_idx) AS indices, list(weight ORDER BY term_idx) AS weights
        FROM tfidf GROUP BY ALL
    ) USING (split, row_id)
)"""


_UNIGRAM_TFIDF = _tfidf("words", 20_000)
_BIGRAMS = (
    "list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])"
)
_BIGRAM_TFIDF = _tfidf(f"words || {_BIGRAMS}", 30_000)

_TERM_WEIGHTS = """
SELECT split, row_id, coalesce(term_idx, -1) AS term_idx, term, coalesce(weight, 0) AS weight
FROM split_docs LEFT JOIN tfidf USING (split, row_id)"""


def saved_tfidf(corpus: str) -> str:
    """Build the CTEs ending in saved_tfidf, the TF-IDF weights of `corpus` using the saved model's vocabulary."""
    return f"""{CLEAN_TEXTS},
occurrences AS (
    SELECT row_id, unnest(regexp_extract_all(clean_text, '{TERM}')) AS term FROM clean_texts WHERE corpus = '{corpus}'
),
saved_tfidf AS (
    SELECT row_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
    FROM (
        SELECT row_id, term, (1 + ln(count(*))) * idf AS raw
        FROM occurrences JOIN model_terms USING (term) GROUP BY row_id, term, idf
    )
)"""


FIT_VOCABULARY = (
    f"WITH {_UNIGRAM_TFIDF} SELECT term, term_idx, df, total_count, idf FROM vocabulary"
)

TFIDF_FEATURES = f"WITH {_UNIGRAM_TFIDF} {_TERM_WEIGHTS}"

TFIDF_BIGRAMS = f"WITH {_BIGRAM_TFIDF} {_TERM_WEIGHTS}"

TFIDF_SAVED_VOCABULARY = f"""
WITH {saved_tfidf("unlabelled")}
SELECT row_id, coalesce(term, '') AS term, coalesce(weight, 0) AS weight
FROM unlabelled_docs LEFT JOIN saved_tfidf USING (row_id)"""

TFIDF_WITH_TYPE = f"""
WITH {_UNIGRAM_TFIDF},
types AS (
    SELECT doc_type, (row_number() OVER (ORDER BY doc_type) - 1)::INT AS type_idx
    FROM split_docs WHERE split = 'train' AND doc_type IS NOT NULL GROUP BY doc_type
)
SELECT split, row_id, type_idx, n_terms + (SELECT count(*) FROM types)::INT AS n_features,
       if(type_idx IS NULL, indices, indices || [n_terms + type_idx]) AS indices,
       if(type_idx IS NULL, weights, weights || [1]) AS weights
FROM vectors LEFT JOIN types USING (doc_type)"""

EMBED_TEXT = f"WITH {PLAIN_TEXTS}, {EMBEDDINGS} SELECT corpus, row_id, n_known, embedding FROM embeddings"

FUSE_FEATURES = f"""
WITH {_UNIGRAM_TFIDF}, {EMBEDDINGS}
SELECT split, row_id, n_terms + 384 AS n_features, indices || range(n_terms, n_terms + 384)::INT[] AS indices,
       weights || unit_embedding AS weights
FROM vectors JOIN embeddings USING (corpus, row_id)"""
