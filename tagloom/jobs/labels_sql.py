"""DuckDB SQL equivalents of the label jobs."""

from tagloom.jobs.inputs_sql import DOCS, SPLITS

_PAIRS = """
pairs AS (
    SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_rows
    FROM holders a JOIN holders b ON a.row_id = b.row_id AND a.label <> b.label GROUP BY ALL
)"""

_SUPPORT = f"""{DOCS}, {SPLITS},
support AS (
    SELECT label, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val
    FROM holders JOIN splits USING (row_id) GROUP BY label
)"""

BUILD_LABEL_TARGETS = f"""
WITH {DOCS}
SELECT row_id, label_cells AS labels,
       list_transform(all_labels, lambda label: list_contains(label_set, label)::INT) AS target, label_set
FROM docs, (SELECT coalesce(list(label ORDER BY label), []) AS all_labels FROM dictionary)"""

LABEL_FREQUENCY = f"""
WITH {DOCS}
SELECT label, label_idx, split_part(label, ' - ', 1) AS code, n_rows,
       CASE WHEN n_rows < 80 THEN 'rare' WHEN n_rows < 200 THEN 'medium' ELSE 'common' END AS band,
       n_rows // 5 AS expected_val, expected_val < 10 AS low_support
FROM dictionary"""

LABEL_CARDINALITY = f"""
WITH {DOCS}
SELECT DISTINCT len(label_set)::INT AS n_labels, count(*) OVER (PARTITION BY len(label_set)) AS n_rows,
       n_rows / count(*) OVER () AS share, cume_dist() OVER (ORDER BY len(label_set)) AS cum_share
FROM docs"""

LABEL_COOCCURRENCE = f"""
WITH {DOCS}, {_PAIRS}
SELECT label_a, label_b, coalesce(n_rows, 0) AS n_rows
FROM (SELECT a.label AS label_a, b.label AS label_b FROM dictionary a, dictionary b)
LEFT JOIN pairs USING (label_a, label_b)"""

TOP_LABEL_PAIRS = f"""
WITH {DOCS}, {_PAIRS}
SELECT (row_number() OVER (ORDER BY n_rows DESC, label_a, label_b))::INT AS place, label_a, label_b,
       split_part(label_a, ' - ', 1) AS code_a, split_part(label_b, ' - ', 1) AS code_b, n_rows
FROM pairs WHERE label_a < label_b QUALIFY place <= 10"""

TYPE_DISTRIBUTION = f"""
WITH {DOCS}
SELECT doc_type, count(*) AS n_rows, avg(len(label_set)) AS mean_labels,
       (SELECT avg(len(label_set)) FROM docs) AS overall_mean_labels
FROM docs WHERE doc_type IS NOT NULL GROUP BY doc_type"""

EXTREME_LABELS = f"""
WITH {_SUPPORT}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sign * n_train, label))::INT AS place, label, n_train, n_val
FROM support, (VALUES ('commonest', -1), ('rarest', 1)) AS sides(side, sign) QUALIFY place <= 3"""

BALANCED_WEIGHTS = f"""
WITH {_SUPPORT}
SELECT label, n_train AS n_pos, n - n_train AS n_neg,
       n / nullif(2 * n_pos, 0) AS pos_weight, n / nullif(2 * n_neg, 0) AS neg_weight
FROM support, (SELECT count(*) AS n FROM splits WHERE split = 'train')"""
