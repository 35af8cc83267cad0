"""DuckDB reference queries for the audit jobs."""

from tagloom.jobs.inputs_sql import CORPORA

AUDIT_CORPUS = f"""
WITH {CORPORA},
id_rows AS (SELECT corpus, unique_id, count(*) AS n FROM corpora WHERE unique_id IS NOT NULL GROUP BY ALL),
shared AS (SELECT unique_id FROM id_rows GROUP BY ALL HAVING count(*) = 2)
SELECT corpus, count(row_id) AS n_rows, count(DISTINCT unique_id) AS n_ids,
       count(DISTINCT unique_id) FILTER (n > 1) AS n_repeated_ids, (SELECT count(*) FROM shared) AS n_shared_ids,
       count(row_id) - count(unique_id) AS n_null_ids, count(row_id) - count(text) AS n_null_texts,
       list_sort(list_distinct(list(doc_type))) AS doc_types
FROM (VALUES ('labelled'), ('unlabelled')) AS names(corpus)
LEFT JOIN corpora USING (corpus) LEFT JOIN id_rows USING (corpus, unique_id)
GROUP BY corpus"""

NULL_PROFILE = """
WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE row_id)) FROM labelled_docs)
SELECT column_name, n_rows - n_values AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct,
       column_name LIKE 'label%' AND n_values = 0 AS droppable
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_values)"""

DUPLICATE_IDS = f"""
WITH {CORPORA}
SELECT corpus, unique_id, count(*) AS n_rows, count(DISTINCT text) AS n_texts, min(row_id) AS first_row_id
FROM corpora WHERE unique_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

OVERLAP_TEXT_COMPARE = f"""
WITH {CORPORA},
sides AS (SELECT corpus, unique_id, count(*) AS n, first(text ORDER BY row_id) AS text FROM corpora GROUP BY ALL),
shared_texts AS (SELECT unique_id, text FROM labelled_docs INTERSECT SELECT unique_id, text FROM unlabelled_docs)
SELECT l.unique_id, l.n AS n_labelled, u.n AS n_unlabelled,
       left(l.text, 60) AS labelled_preview, left(u.text, 60) AS unlabelled_preview,
       coalesce(l.text = u.text, false) AS same_text,
       (SELECT count(text) FROM shared_texts s WHERE s.unique_id = l.unique_id) AS n_shared_texts
FROM sides l JOIN sides u ON l.unique_id = u.unique_id AND l.corpus = 'labelled' AND u.corpus = 'unlabelled'"""

HTML_PREVALENCE = """
SELECT count(*) AS n_rows, count(*) FILTER (is_html) AS n_html, 100 * n_html / nullif(n_rows, 0) AS html_pct,
       min(row_id) FILTER (is_html) AS example_row_id, left(arg_min(text, row_id) FILTER (is_html), 350) AS example
FROM (SELECT *, regexp_matches(text, '<[A-Za-z]') AS is_html FROM labelled_docs)"""
