"""DuckDB SQL equivalents of the sampling jobs."""

from tagloom.jobs.inputs_sql import DOCS, SPLITS

TRAIN_VAL_SPLIT = f"WITH {SPLITS} SELECT row_id, split FROM splits"

KFOLD_ASSIGN = f"""
WITH {SPLITS}
SELECT 'outer5' AS scheme, row_id, (ntile(5) OVER (ORDER BY md5('42:' || row_id), row_id))::INT AS fold FROM splits
UNION ALL
SELECT 'inner3', row_id, (ntile(3) OVER (ORDER BY md5('42:' || row_id), row_id))::INT
FROM splits WHERE split = 'train'"""

SAMPLE_EXACT_N = f"""
WITH {SPLITS}
SELECT pct, row_id FROM splits, unnest([10, 20, 35, 50, 65, 80, 100]) AS draws(pct) WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY pct ORDER BY md5('42:' || pct || ':' || row_id), row_id)
        <= greatest(50, pct * count(*) OVER (PARTITION BY pct) // 100)"""

OVERSAMPLE_RARE_LABELS = f"""
WITH {DOCS}, {SPLITS},
train AS (SELECT row_id, label_set FROM docs JOIN splits USING (row_id) WHERE split = 'train'),
rare AS (
    SELECT label FROM holders JOIN train USING (row_id) GROUP BY label
    HAVING 100 * count(*) < 3 * (SELECT count(*) FROM train)
)
SELECT row_id, copy_no, label_set FROM train, unnest([1, 2, 3, 4, 5]) AS copies(copy_no)
WHERE copy_no = 1 OR row_id IN (SELECT row_id FROM holders JOIN rare USING (label))"""
