"""Text profiling jobs: exact and approximate statistics for lengths, token counts and term frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.html import has_html
from tagloom.functions.numbers import percent, total
from tagloom.functions.text import ENCODER_CHARS, split_on_space, text_length
from tagloom.jobs.inputs import Inputs
from tagloom.operators import labels, sketches, terms
from tagloom.operators.distributions import describe, histograms
from tagloom.plans.parallel import run_concurrently, repartition_small_scan
from tagloom.plans.storage import checkpoint
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import LABELLED, UNLABELLED


def _clean_tokens() -> Column:
    return split_on_space(F.col("clean_text"))


def _alias_summary_columns(suffix: str) -> list[Column | str]:
    """Return the `describe` statistics columns, appending `suffix` to mean, std, min and max."""
    mean_col, std_col, min_col, max_col = (
        F.col(name).alias(f"{name}_{suffix}") for name in ("mean", "std", "min", "max")
    )
    return [mean_col, std_col, min_col, "q1", "median", "q3", max_col]


def _length_summary(docs_df: DataFrame, **conditions: Column) -> DataFrame:
    """Summarise raw text lengths, with the percentages of rows over the encoder limit and matching each condition."""
    length = text_length(F.col("text"))
    pct_conditions = {"long_pct": length > ENCODER_CHARS, **conditions}
    return describe(docs_df, length, **pct_conditions).select(
        "n_rows",
        *_alias_summary_columns("length"),
        *[percent(F.col(name), F.col("n_rows")).alias(name) for name in pct_conditions],
    )


def _top_terms_per_label(inputs: Inputs) -> DataFrame:
    return terms.top_terms_per_label(
        repartition_small_scan(inputs.docs),
        terms.report_terms(),
        inputs.stop_words("report"),
    )


def explore_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report tables for the labelled corpus and return their summary statistics."""
    inputs = Inputs(spark, data_dir)
    out = OutputFolder(spark, out_dir, "exploration")
    docs_df = inputs.docs

    def write_summaries() -> dict[str, DataFrame]:
        counts_df = checkpoint(docs_df.groupBy("doc_type", "label_set").count())
        return out.write_all(
            label_frequency=labels.label_frequency(counts_df, "count"),
            label_cardinality=labels.label_cardinality(counts_df, "count"),
            type_distribution=labels.type_distribution(counts_df, "count"),
            text_lengths=_length_summary(docs_df, html_pct=has_html(F.col("text"))),
            label_cooccurrence=labels.label_cooccurrence(
                counts_df, labels.count_labels(counts_df).labels, "count"
            ),
        )

    def write_top_terms() -> DataFrame:
        return out.write("top_terms_per_label", _top_terms_per_label(inputs))

    reports, _ = run_concurrently(spark, write_summaries, write_top_terms)
    return _summarize_reports(reports)


def _summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    n_labels = F.col("n_labels")
    n_rows = F.col("n_rows")
    doc_stats_df = reports["label_cardinality"].agg(
        total(n_rows).alias("n_rows"),
        F.try_divide(F.sum(n_labels * n_rows), F.sum(n_rows)).alias("mean_labels"),
        F.percentile(n_labels, 0.5, n_rows).alias("median_labels"),
        F.max(n_labels).alias("max_labels"),
        percent(total(F.when(n_labels == 1, n_rows)), F.sum(n_rows)).alias(
            "single_pct"
        ),
    )
    summary_df = doc_stats_df.withColumns(
        {
            "per_label": labels.label_imbalance(reports["label_frequency"])
            .select(F.struct("*"))
            .scalar(),
            "texts": reports["text_lengths"]
            .select(F.struct("html_pct", "long_pct"))
            .scalar(),
        }
    )
    return summary_df.select(
        "n_rows", "per_label.*", *doc_stats_df.drop("n_rows").columns, "texts.*"
    )


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw text lengths and the percentage of documents exceeding the encoder limit."""
    return _length_summary(Inputs(spark, data_dir).labelled)


def token_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise token counts and count empty documents after cleaning."""
    inputs = Inputs(spark, data_dir)
    cleaned_df = inputs.cleaner.clean(repartition_small_scan(inputs.corpora))
    summary_df = describe(
        cleaned_df, F.size(_clean_tokens()), ["corpus"], n_empty=F.col("n_words") == 0
    )
    return summary_df.select(
        "corpus", "n_rows", "n_empty", *_alias_summary_columns("tokens")
    )


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the text length, its logarithm and the token count after cleaning."""
    inputs = Inputs(spark, data_dir)
    cleaned_df = inputs.cleaner.clean(
        repartition_small_scan(inputs.labelled).withColumn(
            "chars", text_length(F.col("text"))
        )
    )
    measures = {
        "chars": F.col("chars"),
        "log_chars": F.greatest("chars", F.lit(1)),
        "tokens": F.size(_clean_tokens()),
    }
    return histograms(cleaned_df, measures, logarithmic=["log_chars"])


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-document occurrences of the 8,000 most frequent report terms in the labelled corpus."""
    inputs = Inputs(spark, data_dir)
    return terms.document_term_counts(
        repartition_small_scan(inputs.labelled),
        terms.report_terms(),
        inputs.stop_words("report"),
    )


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent report terms in each label's documents."""
    return _top_terms_per_label(Inputs(spark, data_dir))


def top_terms_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 200 most frequent cleaned terms, with relative weights for a word cloud."""
    inputs = Inputs(spark, data_dir)
    return terms.top_terms_weighted(
        inputs.cleaner.clean(repartition_small_scan(inputs.labelled)), _clean_tokens()
    )


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, texts and cleaned terms per corpus, to size audits and vocabularies."""
    inputs = Inputs(spark, data_dir)

    def estimate_counts(corpus: str, docs_df: DataFrame) -> DataFrame:
        counts_df = sketches.estimate_corpus_size(
            inputs.cleaner.clean(repartition_small_scan(docs_df)), _clean_tokens()
        )
        return counts_df.select(F.lit(corpus).alias("corpus"), "*")

    return estimate_counts(LABELLED, inputs.labelled).unionByName(
        estimate_counts(UNLABELLED, inputs.unlabelled)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quartiles per document type, to show the impact of encoder truncation."""
    known_type_df = Inputs(spark, data_dir).labelled.filter(
        F.col("doc_type").isNotNull()
    )
    quartiles_df = sketches.estimate_quantiles(
        known_type_df, text_length(F.col("text")), ["doc_type"], [25, 50, 75]
    )
    return quartiles_df.select(
        "doc_type", "pct", "n_rows", F.col("value").cast("int").alias("text_length")
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent cleaned terms without counting the whole vocabulary."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_frequent_tokens(
        inputs.cleaner.clean(repartition_small_scan(inputs.labelled)), _clean_tokens()
    )
