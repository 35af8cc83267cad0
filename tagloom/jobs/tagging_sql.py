"""DuckDB SQL equivalents of the jobs that run inference with the saved model."""

from tagloom.jobs.features_sql import saved_tfidf
from tagloom.jobs.inputs_sql import CONFUSION, DOCS, EMBEDDINGS, LABEL_REPORT, SPLITS


def _margins(corpus: str) -> str:
    return f"""{saved_tfidf(corpus)}, {EMBEDDINGS},
contributions AS (
    SELECT row_id, entry.label, term, weight * entry.weight AS contribution
    FROM saved_tfidf JOIN (SELECT term, unnest(weights) AS entry FROM model_terms) USING (term)
),
term_parts AS (SELECT row_id, label, sum(contribution) AS from_terms FROM contributions GROUP BY ALL),
margins AS (
    SELECT row_id, label, threshold, sigmoids,
           intercept + coalesce(from_terms, 0) + list_dot_product(unit_embedding, dense_weights) AS score
    FROM (SELECT * FROM embeddings, model_labels WHERE corpus = '{corpus}') LEFT JOIN term_parts USING (row_id, label)
)"""


TAGS = f"""{_margins("unlabelled")},
tags AS (
    SELECT row_id, unique_id, published_at, label, score, score < threshold AS is_fallback
    FROM margins JOIN unlabelled_docs USING (row_id) WINDOW document AS (PARTITION BY row_id)
    QUALIFY score >= threshold
         OR bool_and(score < threshold) OVER document AND row_number() OVER (document ORDER BY score DESC, label) = 1
)"""

DECISION_SCORES = f"WITH {TAGS} SELECT row_id, label, score FROM margins"

PREDICT_PROBA = f"""
WITH {TAGS}
SELECT row_id, label,
       list_avg([1 / (1 + exp(-(curve.slope * score + curve.shift))) FOR curve IN sigmoids]) AS probability,
       probability > 0.5 AS predicted
FROM margins"""

TAG_DOCUMENTS = (
    f"WITH {TAGS} SELECT row_id, unique_id, label, score, is_fallback FROM tags"
)

EXPLAIN_TAGS = f"""
WITH {TAGS}
SELECT row_id, label, (row_number() OVER (PARTITION BY row_id, label ORDER BY contribution DESC, term))::INT AS place,
       term, contribution
FROM contributions SEMI JOIN tags USING (row_id, label) WHERE contribution > 0 QUALIFY place <= 5"""

MODEL_SAVE_RELOAD = f"""
WITH {TAGS}
SELECT row_id, first(label ORDER BY score DESC, label) AS top_label, max(score) AS top_score,
       coalesce(list(label ORDER BY label) FILTER (score >= threshold), []) AS labels
FROM margins GROUP BY row_id"""

VALIDATE_SAVED_MODEL = f"""
WITH {_margins("labelled")}, {DOCS}, {SPLITS},
cells AS (
    SELECT label, list_contains(label_set, label) AS actual, coalesce(score >= threshold, false) AS predicted
    FROM (SELECT row_id, label_set, label FROM docs, (SELECT label FROM holders UNION SELECT label FROM model_labels))
    JOIN splits USING (row_id) LEFT JOIN margins USING (row_id, label) WHERE split = 'val'
)
SELECT {LABEL_REPORT} FROM (SELECT label, count(*) AS n_docs, {CONFUSION} FROM cells GROUP BY label)"""
