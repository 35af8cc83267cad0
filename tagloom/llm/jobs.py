"""Jobs that run each operator on a data directory with production settings, as functions of (spark, data_dir).

The directory holds Parquet tables: documents (doc_id, text, lang, source), labels (doc_id, toxic), benchmark
(item_id, text) and embeddings (vec_id, embedding). A job returns one row per document, vector or phrase.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import licences, token_counts
from tagloom.llm.collocations import top_collocations, find_collocations
from tagloom.llm.decontamination import find_contamination
from tagloom.llm.embedding_duplicates import group_embeddings
from tagloom.llm.identifiers import VALIDATED_KINDS
from tagloom.llm.language import fit_language_identifier
from tagloom.llm.language_model import fit_language_model
from tagloom.llm.licence_templates import FAMILY_NAMES, NOTICES
from tagloom.llm.manifest import FIELDS, build_manifest
from tagloom.llm.mixing import plan_mixture, cyclic_weights
from tagloom.llm.near_duplicates import NearDuplicates
from tagloom.llm.personal_data import find_personal_data, learn_patterns
from tagloom.llm.repeated_passages import remove_repeated_passages
from tagloom.llm.settings import corpus_session
from tagloom.llm.toxicity import fit_toxicity_model
from tagloom.sources import files
from tagloom.sources.tables import Tables

N_FOLDS = 5
DEFAULT_TOKENIZER = "piece_bpe_32k.model"

# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table in a `corpus_session`, repartitioning only if it is too small to give every core a split."""
    path = Tables(spark, folder).path(name)
    n_cores = spark.sparkContext.defaultParallelism
    table = corpus_session(spark).read.parquet(path)
    return (
        table.repartition(n_cores)
        if files.size(spark, path) < n_cores * _MIN_SPLIT_BYTES
        else table
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.filter(_fold() != 0)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select("doc_id", _is_held_out(0), "lang_pred", "score")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions. The base columns only cover licence family name matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return licences.scan_licences(docs, FAMILY_NAMES + NOTICES, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["position"]).alias("first_word"),
        F.array_max(family_matches["position"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(family_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of five folds is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = spark.read.parquet(Tables(spark, data_dir).path("labels"))
    scored = fit_toxicity_model(
        docs.filter(_fold() != 0), labels.filter(_fold() != 0)
    ).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out(0),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and hash the set of matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids = F.sort_array(
        F.array_distinct(
            F.array_compact(F.col("matches.item_id").cast("array<string>"))
        )
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data (PII) spans in each document. The counts and hash only cover format-validated spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    validated_spans = F.filter(
        "spans", lambda span: ~span["is_learned"] & span["kind"].isin(*VALIDATED_KINDS)
    )
    return find_personal_data(docs, learn_patterns(docs)).select(
        "doc_id",
        *map(count_validated, VALIDATED_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def plan_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document for a corpus-sized mixture with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    n_sampled = (F.col("size") * F.col("n_copies")).alias("taken")
    return plan_mixture(docs, cyclic_weights()).select(
        "doc_id", "size", "source_size", "target", n_sampled, "n_copies"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and flag one to keep per group."""
    return NearDuplicates(shingle_words=2).find(
        read_table(spark, data_dir, "documents")
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.9, and flag one to keep per group.

    Every row also has the audited `recall` of a single search for a pair at the threshold, and the maximum `beam`
    width used.
    """
    groups = group_embeddings(read_table(spark, data_dir, "embeddings"))
    audit = groups.audit.first()
    metrics = {
        "recall": F.lit(audit.recall).cast("double"),
        "beam": F.lit(audit.max_beam).cast("int"),
    }
    return groups.vectors.withColumns(metrics)


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece vocabulary, loaded from TOKENIZER_DIR by default.

    `n_tokens` is the unigram count and `n_encoded` is the tokenizer's own count. They can differ for BPE models.
    """
    if not tokenizer_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer_path, or set TOKENIZER_DIR")
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary, verify=True).select(
        "doc_id", "n_tokens", "n_encoded"
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained without the `held_out` fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(_fold() != 1))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    scored = model.score(docs)
    return scored.select(
        "doc_id",
        _is_held_out(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mine_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, n_best: int = 2_000
) -> DataFrame:
    """Rank each language's frequent phrases of two to five words by association strength."""
    top_phrases = top_collocations(
        find_collocations(read_table(spark, data_dir, "documents"), min_count), n_best
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def prove_membership(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Return each document's Merkle inclusion proof or, given `copy_dir`, verify its documents against the proofs."""
    docs = read_table(spark, data_dir, "documents")
    manifest = build_manifest(docs, [name for name in FIELDS if name in docs.columns])
    return (
        manifest.verify(read_table(spark, copy_dir, "documents"))
        if copy_dir
        else manifest.proofs()
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents, and return removal counts and a hash of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _fold() -> Column:
    """Assign a fold by hashing `doc_id`. A null id has no fold, so it is in neither the training nor held-out set."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS


def _is_held_out(fold: int) -> Column:
    return _fold().eqNullSafe(fold).alias("held_out")
