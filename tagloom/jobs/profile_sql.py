"""DuckDB SQL equivalents of the exact profiling jobs."""

from tagloom.jobs.inputs_sql import CLEAN_TEXTS, DOCS, TERM

_QUARTILES = "quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3"

# strip_accents does not normalise Unicode compatibility characters such as ligatures; the unit tests cover those.
_TERM_COUNTS = f"""
normalised AS (
    SELECT row_id, strip_accents(lower(regexp_replace(text, '<[^>]+>', ' ', 'g'))) AS text FROM labelled_docs
),
occurrences AS (
    SELECT * FROM (SELECT row_id, unnest(regexp_extract_all(text, '{TERM}')) AS term FROM normalised)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'report')
),
kept AS (SELECT term FROM occurrences GROUP BY term ORDER BY count(*) DESC, term LIMIT 8000),
term_counts AS (SELECT row_id, term, count(*) AS n FROM occurrences JOIN kept USING (term) GROUP BY ALL)"""

EXPLORE_CORPUS = f"""
WITH {DOCS},
per_label AS (
    SELECT count(*) AS n_labels, first(label ORDER BY n_rows DESC, label) AS commonest_label,
           first(label ORDER BY n_rows, label) AS rarest_label, max(n_rows) / min(n_rows) AS imbalance,
           avg(n_rows) AS mean_frequency, count(*) FILTER (n_rows < 80) AS n_rare_labels
    FROM dictionary
),
per_document AS (
    SELECT count(*) AS n_rows, avg(len(label_set)) AS mean_labels, median(len(label_set)) AS median_labels,
           max(len(label_set))::INT AS max_labels, avg(100 * (len(label_set) = 1)::INT) AS single_pct,
           avg(100 * regexp_matches(coalesce(text, ''), '<[A-Za-z]')::INT) AS html_pct,
           avg(100 * (length(coalesce(text, '')) > 1000)::INT) AS long_pct
    FROM docs
)
SELECT n_rows, per_label.*, per_document.* EXCLUDE n_rows FROM per_label, per_document"""

TEXT_LENGTH_STATS = f"""
SELECT count(*) AS n_rows, avg(n) AS mean_length, stddev_samp(n) AS std_length, min(n) AS min_length, {_QUARTILES},
       max(n) AS max_length, avg(100 * (n > 1000)::INT) AS long_pct
FROM (SELECT coalesce(length(text), 0)::INT AS n FROM labelled_docs)"""

TOKEN_COUNT_STATS = f"""
WITH {CLEAN_TEXTS}
SELECT corpus, count(*) AS n_rows, count(*) FILTER (n_words = 0) AS n_empty, avg(n) AS mean_tokens,
       stddev_samp(n) AS std_tokens, min(n) AS min_tokens, {_QUARTILES}, max(n) AS max_tokens
FROM (SELECT *, len(tokens)::INT AS n FROM clean_texts) GROUP BY corpus"""

LENGTH_HISTOGRAMS = f"""
WITH {CLEAN_TEXTS},
wide AS (
    SELECT coalesce(length(text), 0)::DOUBLE AS chars, log10(greatest(chars, 1)) AS log_chars,
           len(tokens)::DOUBLE AS tokens
    FROM clean_texts WHERE corpus = 'labelled'
),
measured AS (UNPIVOT wide ON COLUMNS(*) INTO NAME measure VALUE value),
ranges AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM measured GROUP BY measure
),
bins AS (
    SELECT measure, bin_no::INT AS bin_no, low + (high - low) * bin_no / 60 AS bin_low,
           low + (high - low) * (bin_no + 1) / 60 AS bin_high
    FROM ranges, range(60) AS numbers(bin_no)
)
SELECT measure, bin_no, bin_low, bin_high,
       count(*) FILTER (value + 1e-13 >= bin_low AND (value + 1e-13 < bin_high OR bin_no = 59)) AS n_rows
FROM bins JOIN measured USING (measure) GROUP BY ALL"""

TERM_COUNTS = f"WITH {_TERM_COUNTS} SELECT row_id, term, n FROM term_counts"

TOP_TERMS_PER_LABEL = f"""
WITH {DOCS}, {_TERM_COUNTS}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, term))::INT AS place, term, n
FROM (SELECT label, term, sum(n)::BIGINT AS n FROM term_counts JOIN holders USING (row_id) GROUP BY ALL)
QUALIFY place <= 10"""

TOP_TERMS_WEIGHTED = f"""
WITH {CLEAN_TEXTS}
SELECT (row_number() OVER (ORDER BY n DESC, term))::INT AS place, term, n, n / max(n) OVER () AS weight
FROM (
    SELECT term, count(*) AS n
    FROM (SELECT unnest(tokens) AS term FROM clean_texts WHERE corpus = 'labelled') GROUP BY term
) QUALIFY place <= 200"""
