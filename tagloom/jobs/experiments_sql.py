"""DuckDB reference queries for the experiment log jobs."""

from tagloom.jobs.evaluation_sql import EVALUATE_RUNS

_METRICS = ("hamming_loss", "f1_micro", "f1_macro", "jaccard", "exact_match")
_METRIC_LIST = ", ".join(_METRICS)

EXPERIMENT_LOG_APPEND = f"""
WITH entries AS (
    SELECT entry_id, study_id, exp_no, description, change_note, {_METRIC_LIST} FROM study_log
    UNION ALL
    SELECT 0, (SELECT coalesce(max(study_id), 0) + 1 FROM study_log), (row_number() OVER (ORDER BY run_name))::INT,
           run_name, '', {", ".join(f"round_even({metric}, 4)" for metric in _METRICS)}
    FROM ({EVALUATE_RUNS})
)
SELECT study_id, (row_number() OVER (PARTITION BY study_id ORDER BY exp_no, entry_id))::INT AS place, exp_no,
       description, change_note, {_METRIC_LIST}
FROM entries"""

EXPERIMENT_BEST = f"""
SELECT study_id, metric, entry_id, exp_no, description, best_value
FROM (UNPIVOT study_log ON {_METRIC_LIST} INTO NAME metric VALUE best_value) WHERE NOT isnan(best_value)
QUALIFY row_number() OVER (
    PARTITION BY study_id, metric ORDER BY if(metric = 'hamming_loss', best_value, -best_value), exp_no, entry_id
) = 1"""

EXPERIMENT_EXTREMES = """
SELECT study_id, side, (row_number() OVER ranking)::INT AS place, entry_id, exp_no, hamming_loss,
       max(hamming_loss) OVER study - min(hamming_loss) OVER study AS loss_span,
       100 * loss_span / nullif(max(hamming_loss) OVER study, 0) AS reduction_pct
FROM study_log, (VALUES ('best', 1), ('worst', -1)) AS sides(side, sign) WHERE NOT isnan(hamming_loss)
WINDOW study AS (PARTITION BY study_id),
       ranking AS (PARTITION BY study_id, side ORDER BY sign * hamming_loss, sign * exp_no, sign * entry_id)
QUALIFY place <= 3"""

EXPERIMENT_DELTAS = f"""
WITH latest AS (
    SELECT * FROM study_log
    QUALIFY row_number() OVER (PARTITION BY study_id, exp_no ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT study_id, own.exp_no, base.exp_no AS baseline_no,
       {", ".join(f"own.{metric} - base.{metric} AS delta_{metric}" for metric in _METRICS)},
       coalesce(own.hamming_loss < base.hamming_loss AND NOT isnan(base.hamming_loss), false) AS improves
FROM latest own JOIN latest base USING (study_id)
WHERE (own.exp_no, base.exp_no) IN (
    (1, 0), (2, 1), (3, 1), (4, 3), (5, 3), (6, 5), (7, 6), (8, 5), (8, 6), (9, 5), (9, 8), (10, 5), (11, 5),
    (12, 5), (12, 6), (13, 9), (14, 13), (15, 13)
)"""
