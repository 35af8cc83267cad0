"""DuckDB SQL equivalents of the threshold jobs."""

from tagloom.jobs.inputs_sql import CONFUSION, SCORE_CELLS, build_metrics_query

_TUNED_THRESHOLDS = f"""{SCORE_CELLS},
candidates AS (SELECT i::INT AS grid_idx, -1 + 2 * i / 49 AS candidate FROM range(50) AS steps(i)),
outcomes AS (
    SELECT run_name, stage, label, grid_idx, candidate, count(*) AS n_docs, {CONFUSION}
    FROM (SELECT *, coalesce(score >= candidate, false) AS predicted FROM stage_cells, candidates)
    GROUP BY run_name, stage, label, grid_idx, candidate
),
fewest_errors AS (
    SELECT * REPLACE (if(fp + fn < n_docs, grid_idx, NULL) AS grid_idx), if(fp + fn < n_docs, candidate, 0) AS threshold
    FROM (
        SELECT * FROM outcomes
        QUALIFY row_number() OVER (PARTITION BY run_name, stage, label ORDER BY fp + fn, grid_idx) = 1
    )
),
hamming AS (SELECT * FROM fewest_errors WHERE stage = 'val'),
highest_f1 AS (
    SELECT *, candidate AS threshold FROM outcomes WHERE stage = 'val'
    QUALIFY row_number() OVER (PARTITION BY run_name, label ORDER BY f1 DESC, grid_idx) = 1
)"""

_PREDICTIONS = f"""{_TUNED_THRESHOLDS},
test_docs AS (
    SELECT DISTINCT run_name, row_id FROM run_scores SEMI JOIN unlabelled_docs USING (row_id)
    WHERE stage = 'test' AND run_name IN (SELECT run_name FROM hamming)
),
test_choices AS (
    SELECT run_name, row_id, list(label ORDER BY label) FILTER (score >= threshold) AS reached,
           [first(label ORDER BY score DESC, label)] AS top
    FROM usable_scores JOIN hamming USING (run_name, label) WHERE usable_scores.stage = 'test' GROUP BY ALL
),
decided AS (
    SELECT run_name, row_id, coalesce(reached, top, []) AS labels, reached IS NULL AND top IS NOT NULL AS used_fallback
    FROM test_docs LEFT JOIN test_choices USING (run_name, row_id)
)"""

TUNE_THRESHOLDS_HAMMING = f"""
WITH {_TUNED_THRESHOLDS}
SELECT run_name, label, grid_idx, threshold, fp + fn AS n_errors,
       CASE WHEN threshold > 0.1 THEN 'precision' WHEN threshold < -0.1 THEN 'recall' ELSE 'near-default' END AS bias
FROM hamming"""

TUNE_THRESHOLDS_F1 = f"WITH {_TUNED_THRESHOLDS} SELECT run_name, label, grid_idx, threshold, f1 FROM highest_f1"

THRESHOLD_SHIFT = f"""
WITH {_TUNED_THRESHOLDS}
SELECT run_name, label, h.threshold AS hamming_threshold, f.threshold AS f1_threshold,
       f.threshold - h.threshold AS delta, if(delta < 0, 'recall', 'precision') AS direction,
       h.fp AS fp_before, h.fn AS fn_before, f.fp AS fp_after, f.fn AS fn_after, h.f1 AS f1_before, f.f1 AS f1_after
FROM hamming h JOIN highest_f1 f USING (run_name, label) WHERE abs(delta) > 0.15"""

THRESHOLD_LEAKAGE = f"""
WITH {_TUNED_THRESHOLDS},
out_of_fold AS (SELECT * FROM fewest_errors WHERE stage = 'oof')
SELECT run_name, avg((predicted <> actual)::INT) AS loss_default,
       avg((coalesce(score >= hamming.threshold, false) <> actual)::INT) AS loss_val_tuned,
       avg((coalesce(score >= out_of_fold.threshold, false) <> actual)::INT) AS loss_oof_tuned,
       loss_default - loss_val_tuned AS apparent_gain, loss_default - loss_oof_tuned AS true_gain,
       loss_val_tuned - loss_oof_tuned AS gap
FROM cells JOIN hamming USING (run_name, label) JOIN out_of_fold USING (run_name, label) GROUP BY run_name"""

APPLY_THRESHOLDS = (
    f"WITH {_PREDICTIONS} SELECT run_name, row_id, labels, used_fallback FROM decided"
)

PREDICTION_SUMMARY = f"""
WITH {_PREDICTIONS},
expected AS (SELECT run_name, avg(len(label_set)) AS val_mean_labels FROM run_docs WHERE stage = 'val' GROUP BY ALL)
SELECT run_name, count(*) AS n_docs, count(*) FILTER (used_fallback OR labels = []) AS n_empty_before,
       count(*) FILTER (labels = []) AS n_empty_after, count(*) FILTER (len(labels) > 10) AS n_over_ten,
       avg(len(labels)) AS mean_labels, val_mean_labels
FROM decided JOIN expected USING (run_name) GROUP BY run_name, val_mean_labels"""

SUBMIT_BEST_RUN = f"""
WITH {_PREDICTIONS},
best AS (SELECT run_name FROM hamming GROUP BY ALL ORDER BY round_even(sum(fp + fn) / sum(n_docs), 4), run_name LIMIT 1)
SELECT row_id, run_name, unique_id, {", ".join(f"labels[{n}] AS label_{n}" for n in range(1, 11))}
FROM (SELECT * FROM unlabelled_docs, best) LEFT JOIN decided USING (run_name, row_id)"""

REPORT_BEST_RUN = f"""
WITH {_TUNED_THRESHOLDS},
tuned_cells AS (
    SELECT run_name, row_id, label, actual, coalesce(score >= threshold, false) AS predicted
    FROM cells JOIN hamming USING (run_name, label)
)
SELECT run_name, n_docs, fp, fn, hamming_loss, f1_micro, f1_macro, jaccard, exact_match,
       row_number() OVER (ORDER BY round_even(hamming_loss, 4), run_name) = 1 AS is_best
FROM ({build_metrics_query("tuned_cells", "run_name")})"""
