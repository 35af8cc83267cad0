"""DuckDB SQL equivalents of the text cleaning jobs."""

from tagloom.jobs.inputs_sql import CLEAN_TEXTS, TOKEN, PLAIN_TEXTS

STRIP_HTML = f"WITH {PLAIN_TEXTS} SELECT row_id, plain_text FROM plain_texts WHERE corpus = 'labelled'"

CLEAN_TEXT_MINIMAL = f"""
WITH {PLAIN_TEXTS}
SELECT corpus, row_id, minimal_text, left(minimal_text, 1000) AS encoder_text, length(minimal_text) > 1000 AS is_cut
FROM plain_texts"""

PREPROCESS_CORPUS = (
    f"WITH {CLEAN_TEXTS} SELECT corpus, row_id, clean_text, n_words FROM clean_texts"
)

TOKEN_REDUCTION = f"""
WITH {CLEAN_TEXTS}
SELECT row_id, len(regexp_extract_all(coalesce(text, ''), '{TOKEN}'))::INT AS raw_tokens,
       len(tokens)::INT AS clean_tokens, 100 * (raw_tokens - clean_tokens) / nullif(raw_tokens, 0) AS reduced_pct
FROM clean_texts WHERE corpus = 'labelled'"""
