"""DuckDB SQL equivalent of the top-k baseline, the only training job that needs no iterative fitting."""

from tagloom.jobs.inputs_sql import DOCS, SPLITS, build_metrics_query

TOPK_BASELINE = f"""
WITH {DOCS}, {SPLITS},
sided AS (SELECT row_id, label_set, split FROM docs JOIN splits USING (row_id)),
grid AS (SELECT row_id, split, label, list_contains(label_set, label) AS actual FROM sided, dictionary),
choice AS (
    SELECT k, ranking[1:k] AS labels
    FROM (SELECT greatest(1, floor(avg(len(label_set)) + 0.5))::INT AS k FROM sided WHERE split = 'train'),
         (SELECT list(label ORDER BY n DESC, label) AS ranking
          FROM (SELECT label, count(*) FILTER (actual AND split = 'train') AS n FROM grid GROUP BY label))
),
baseline_cells AS (SELECT *, list_contains(labels, label) AS predicted FROM grid, choice WHERE split = 'val')
SELECT k, labels, n_docs AS n_val, hamming_loss, f1_micro, f1_macro, jaccard, exact_match
FROM ({build_metrics_query("baseline_cells", "k, labels")})"""
