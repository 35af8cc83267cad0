"""Corpus pipeline: language filtering, near-deduplication, decontamination, PII masking and source mixing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, including extra columns of any name, and empty input produces empty output. Texts are never
truncated, and each is processed by a single task. Stages run in a sibling session configured with `CORPUS_SETTINGS`,
so the caller's session is not modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.decontamination import remove_contaminated
from tagloom.llm.jobs import read_table
from tagloom.llm.language import fit_language_identifier
from tagloom.llm.mixing import mix_sources, cyclic_weights
from tagloom.llm.near_duplicates import NearDuplicates
from tagloom.llm.personal_data import learn_patterns, mask_personal_data
from tagloom.llm.settings import with_corpus_settings
from tagloom.llm.stages import run_stages, table_versions
from tagloom.plans.joins import temp_column_name
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import Tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop texts whose language is unknown or ambiguous.

    Null texts, empty texts and texts without letters are dropped. Filtering depends only on a row's text, even if the
    row is a duplicate or has no `lang`.
    """
    docs = with_corpus_settings(docs)
    return fit_language_identifier(docs).keep_recognised(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row per group.

    The row with the smallest id is kept (nulls last). Identical rows count as duplicates. Null texts and texts without
    words are always kept.
    """
    return NearDuplicates().remove(with_corpus_settings(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the benchmark table, or contain a shorter item in full.

    Null texts and texts without words are kept. Duplicate rows are either all kept or all dropped.
    """
    return remove_contaminated(
        with_corpus_settings(docs), read_table(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders such as <EMAIL>, and update `n_chars` for modified texts.

    No rows are dropped, null texts remain null, and duplicate rows are masked identically.
    """
    docs = with_corpus_settings(docs)
    original_text_col = temp_column_name()
    masked_df = mask_personal_data(
        docs.withColumn(original_text_col, F.col("text")), learn_patterns(docs)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col(original_text_col)
        masked_df = masked_df.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return masked_df.drop(original_text_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that word counts per source (nulls last) follow the ratio 1, 2, 3, 1, ...

    Adds a `copy` column, or `copy_` if that name is taken. Null texts count as zero words, and duplicate rows are
    sampled identically.
    """
    return mix_sources(with_corpus_settings(docs), cyclic_weights())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table. Each output is saved to `run_dir`, added to its manifest and read back.

    Rerunning with the same `run_dir` skips completed stages. It defaults to a new pipeline-<id> folder in the shared
    folder. Output tables 1 to 3 contain unmasked PII, as do the intermediate near-deduplication tables in the shared
    folder. They are no longer needed once table 4 is written.
    """
    input_versions = table_versions(
        spark, *map(Tables(spark, sf_dir).path, ["documents", "benchmark"])
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        read_table(spark, sf_dir, "documents"),
        stages,
        OutputFolder(spark, run_dir, "pipeline"),
        input_versions,
    )
