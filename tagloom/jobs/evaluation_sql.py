"""DuckDB reference queries for the evaluation jobs that have exact results."""

from tagloom.jobs.inputs_sql import (
    CONFUSION,
    LABEL_REPORT,
    SCORE_CELLS,
    build_metrics_query,
)

_PER_LABEL = f"""{SCORE_CELLS},
per_label AS (SELECT run_name, label, count(*) AS n_docs, {CONFUSION} FROM cells GROUP BY run_name, label),
difficulty AS (
    SELECT run_name, label, f1, n_rows - tp - fn AS train_support, tp + fn AS val_support
    FROM per_label JOIN dictionary USING (label)
)"""

_PER_TYPE = f"""{SCORE_CELLS},
overall AS ({build_metrics_query("cells", "run_name")}),
per_type AS (
    SELECT types.*, overall.hamming_loss AS overall_loss
    FROM ({build_metrics_query("cells", "run_name, doc_type")}) AS types JOIN overall USING (run_name) WHERE types.n_docs >= 5
)"""

_CURVES = f"""{SCORE_CELLS},
supports AS (SELECT run_name, label, count(*) FILTER (actual) AS support FROM cells GROUP BY ALL),
points AS (
    SELECT run_name, label, actual, dense_rank() OVER curve AS point_no, score AS cutoff,
           count(*) FILTER (actual) OVER curve AS tp, count(*) FILTER (NOT actual) OVER curve AS fp
    FROM cells WHERE score IS NOT NULL WINDOW curve AS (PARTITION BY run_name, label ORDER BY score DESC)
)"""

EVALUATE_RUNS = f"""
WITH {SCORE_CELLS}
SELECT run_name, n_docs, hamming_loss, f1_micro, f1_macro, jaccard, exact_match
FROM ({build_metrics_query("cells", "run_name")})"""

CLASSIFICATION_REPORT = (
    f"WITH {_PER_LABEL} SELECT run_name, {LABEL_REPORT} FROM per_label"
)

COMPARE_RUNS = f"""
WITH {SCORE_CELLS},
on_shared AS (
    SELECT own.run_name, other.run_name AS other_run, label, {CONFUSION}
    FROM cells own JOIN run_docs other USING (row_id, stage) GROUP BY own.run_name, other.run_name, label
)
SELECT a.run_name AS run_a, b.run_name AS run_b, a.label, a.tp + a.fn AS support, a.fp AS fp_a, a.fn AS fn_a,
       b.fp AS fp_b, b.fn AS fn_b, a.f1 AS f1_a, b.f1 AS f1_b, b.f1 - a.f1 AS f1_delta
FROM on_shared a JOIN on_shared b ON a.other_run = b.run_name AND b.other_run = a.run_name AND a.label = b.label
WHERE a.run_name < b.run_name"""

PREDICTION_DIFF = f"""
WITH {SCORE_CELLS},
codes AS (
    SELECT run_name, row_id, split_part(label, ' - ', 1) AS code, bool_or(actual) AS held, bool_or(predicted) AS given
    FROM cells GROUP BY ALL
)
SELECT run_name, row_id,
       coalesce(list(code ORDER BY code) FILTER (held), []) AS actual,
       coalesce(list(code ORDER BY code) FILTER (given), []) AS predicted,
       coalesce(list(code ORDER BY code) FILTER (given AND NOT held), []) AS extra,
       coalesce(list(code ORDER BY code) FILTER (held AND NOT given), []) AS missed,
       bool_and(held = given) AS is_exact
FROM codes GROUP BY ALL"""

ERROR_TOTALS = f"""
WITH {SCORE_CELLS}
SELECT run_name, if(label IS NULL, 'total', 'label') AS scope, coalesce(label, '') AS label, tp + fn AS n_actual,
       tp + fp AS n_predicted, fp, fn, fp / n_docs AS fp_per_doc, fn / n_docs AS fn_per_doc
FROM (
    SELECT run_name, label, count(DISTINCT row_id) AS n_docs, {CONFUSION} FROM cells GROUP BY run_name, ROLLUP (label)
)"""

LABEL_COUNT_CORRELATION = f"""
WITH {SCORE_CELLS}
SELECT run_name, count(*) AS n_docs, avg(a) AS mean_actual, avg(p) AS mean_predicted,
       if(min(a) < max(a) AND min(p) < max(p), corr(a, p), NULL) AS pearson_r
FROM (SELECT run_name, row_id, count(*) FILTER (actual) AS a, count(*) FILTER (predicted) AS p FROM cells GROUP BY ALL)
GROUP BY run_name"""

METRICS_BY_TYPE = f"""
WITH {_PER_TYPE}
SELECT run_name, doc_type, n_docs, hamming_loss, f1_micro, f1_macro, jaccard,
       hamming_loss > overall_loss AS above_overall
FROM per_type"""

TYPE_DISPARITY = f"""
WITH {_PER_TYPE}
SELECT run_name, count(*) AS n_types, first(doc_type ORDER BY hamming_loss, doc_type) AS best_type,
       first(doc_type ORDER BY hamming_loss DESC, doc_type) AS worst_type,
       min(hamming_loss) AS best_loss, max(hamming_loss) AS worst_loss, worst_loss - best_loss AS loss_range,
       worst_loss / nullif(best_loss, 0) AS loss_ratio, overall_loss,
       count(*) FILTER (hamming_loss > overall_loss) AS n_above
FROM per_type GROUP BY run_name, overall_loss"""

HARDEST_LABELS = f"""
WITH {_PER_LABEL}
SELECT run_name, (row_number() OVER (PARTITION BY run_name ORDER BY f1, label))::INT AS place, label, f1,
       train_support, val_support
FROM difficulty QUALIFY place <= 10"""

SUPPORT_F1_CORRELATION = f"""
WITH {_PER_LABEL}
SELECT run_name, count(*) AS n_labels, count(*) FILTER (f1 = 0) AS n_zero_f1,
       if(min(f1) < max(f1) AND min(train_support) < max(train_support), corr(train_support, f1), NULL) AS pearson_r
FROM difficulty GROUP BY run_name"""

PR_CURVE = f"""
WITH {_CURVES}
SELECT DISTINCT run_name, label, point_no, cutoff, tp, fp, tp / (tp + fp) AS "precision", tp / support AS recall
FROM points JOIN supports USING (run_name, label) WHERE support > 0
UNION ALL
SELECT run_name, label, 0, NULL, 0, 0, 1, 0 FROM supports WHERE support > 0"""

AVERAGE_PRECISION = f"""
WITH {_CURVES}
SELECT run_name, label, support, coalesce(sum(tp / (tp + fp) / support) FILTER (actual), 0) AS average_precision
FROM supports LEFT JOIN points USING (run_name, label) GROUP BY run_name, label, support"""
