"""DuckDB SQL batch queries that reproduce the final output tables of the streaming jobs."""

from tagloom.jobs.inputs_sql import SCORE_CELLS, build_metrics_query
from tagloom.jobs.tagging_sql import TAGS

STREAM_ID_AUDIT = """
SELECT unique_id, count(*) AS n_rows, min(row_id) AS first_row_id, max(published_at) AS last_published_at,
       (SELECT count(*) FROM labelled_docs WHERE labelled_docs.unique_id = arrived.unique_id) AS n_labelled
FROM unlabelled_docs AS arrived WHERE unique_id IS NOT NULL GROUP BY unique_id"""

STREAM_TAG_DOCUMENTS = f"""
WITH {TAGS}
SELECT row_id, unique_id, list(label ORDER BY label) AS labels, bool_or(is_fallback) AS used_fallback
FROM tags GROUP BY ALL"""

STREAM_DAILY_TAG_SUMMARY = f"""
WITH {TAGS}
SELECT published_at::DATE AS published_on, count(DISTINCT row_id) AS n_docs, count(*) AS n_tags,
       count(*) FILTER (is_fallback) AS n_fallback, n_tags / n_docs AS mean_labels
FROM tags WHERE published_at IS NOT NULL GROUP BY published_on"""

STREAM_TYPE_ERRORS = f"""
WITH {SCORE_CELLS}
SELECT run_name, doc_type, n_docs, tp, fp, fn, hamming_loss FROM ({build_metrics_query("cells", "run_name, doc_type")})"""
