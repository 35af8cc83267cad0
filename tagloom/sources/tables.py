"""Input tables, each stored as a Parquet file or folder named <table>.parquet."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources import files

LABELLED, UNLABELLED = "labelled", "unlabelled"
DOCUMENT_COLUMNS = ("row_id", "unique_id", "doc_type", "text")

SCHEMAS = {
    "unlabelled_docs": "row_id bigint, unique_id string, doc_type string, text string, published_at timestamp_ntz",
    "csv_exports": "file_id bigint, file_name string, content binary",
    "run_scores": "row_id bigint, run_name string, stage string, label string, score double, scored_at timestamp_ntz",
    "study_log": (
        "entry_id bigint, study_id bigint, exp_no int, description string, change_note string, hamming_loss double, "
        "f1_micro double, f1_macro double, jaccard double, exact_match double, logged_at timestamp_ntz"
    ),
    "stop_words": "word string, list_name string",
    "lemma_forms": "form string, lemma string",
    "word_vectors": "word string, embedding array<float>",
    "model_terms": "term string, idf double, weights array<struct<label: string, weight: double>>",
    "model_labels": (
        "label string, intercept double, threshold double, dense_weights array<double>, "
        "sigmoids array<struct<slope: double, shift: double>>"
    ),
}


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df`, or raise a ValueError listing the required columns that are missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df


class Tables:
    """Reader for the tables in a data folder, or in a comma-separated list of folders searched in order.

    `text_col` and `type_col` name the corpora's text and type columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        text_col: str = "text",
        type_col: str = "doc_type",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._source_columns = {name: name for name in DOCUMENT_COLUMNS} | {
            "text": text_col,
            "doc_type": type_col,
        }

    def path(self, name: str) -> str:
        literal_path = f"{self.data_dir}/{name}.parquet"
        if "," not in literal_path:
            return literal_path
        candidates = [
            literal_path,
            *(f"{folder}/{name}.parquet" for folder in str(self.data_dir).split(",")),
        ]
        return next(
            (path for path in candidates if files.exists(self.spark, path)),
            literal_path,
        )

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table using its fixed schema from `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _read_corpus(self, name: str) -> DataFrame:
        # The number of label columns varies by corpus, so infer the schema and then validate it.
        corpus_df = require_columns(
            self.spark.read.parquet(self.path(name)),
            self._source_columns.values(),
            name,
        )
        return corpus_df.withColumns(
            {column: F.col(source) for column, source in self._source_columns.items()}
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """The labelled corpus: the document columns plus label_1, label_2 and so on."""
        return self._read_corpus("labelled_docs")

    @cached_property
    def unlabelled(self) -> DataFrame:
        """The documents to be tagged."""
        return self._read_corpus("unlabelled_docs")

    @property
    def corpora(self) -> DataFrame:
        """The union of both corpora, with a `corpus` column identifying each document's source."""
        labelled_df = self.labelled.select(
            F.lit(LABELLED).alias("corpus"), *DOCUMENT_COLUMNS
        )
        return labelled_df.unionByName(
            self.unlabelled.select(F.lit(UNLABELLED).alias("corpus"), *DOCUMENT_COLUMNS)
        )
