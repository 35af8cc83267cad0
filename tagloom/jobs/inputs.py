"""Job inputs, loaded in the formats that the operators expect."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.features.embedding import WordVectorEncoder
from tagloom.features.featurizer import FeatureSpec, Preparer
from tagloom.learning.model import TextModel
from tagloom.learning.store import import_linear_model, load_model
from tagloom.learning.workbench import TrainingSession
from tagloom.operators.cleaning import TextCleaner, english_stop_words
from tagloom.operators.labels import LabelCounts, count_labels, with_label_set
from tagloom.operators.sampling import with_split
from tagloom.operators.scores import collect_predictions, gather_scores
from tagloom.sources.tables import DOCUMENT_COLUMNS, Tables

logger = logging.getLogger(__name__)

RUN_KEYS = ["run_name"]


class Inputs(Tables):
    """The tables in a data folder, plus the derived tables and lexical resources shared across jobs."""

    @cached_property
    def docs(self) -> DataFrame:
        """The labelled corpus with a `label_set` column."""
        return with_label_set(self.labelled)

    @cached_property
    def label_counts(self) -> LabelCounts:
        return count_labels(self.docs)

    @property
    def labels(self) -> list[str]:
        """The distinct labels, in label index order."""
        return self.label_counts.labels

    @cached_property
    def split_docs(self) -> DataFrame:
        """`docs` with the standard train/validation `split` column shared by all experiments."""
        return with_split(self.docs)

    @property
    def train_docs(self) -> DataFrame:
        return self.split_docs.filter(F.col("split") == "train")

    @property
    def val_docs(self) -> DataFrame:
        return self.split_docs.filter(F.col("split") == "val")

    @property
    def all_splits(self) -> DataFrame:
        """The 'train' and 'val' splits, unioned with the unlabelled documents as the 'test' split."""
        test_docs = self.unlabelled.select(
            F.lit("test").alias("split"), *DOCUMENT_COLUMNS
        )
        return self.split_docs.select("split", *DOCUMENT_COLUMNS).unionByName(test_docs)

    def stop_words(self, list_name: str) -> DataFrame:
        """Return the 'clean' or 'report' stop words, or Spark's English list if the stop_words table is missing."""
        if not self.has("stop_words"):
            logger.warning(
                "%s has no stop_words table, so Spark's English stop list is used",
                self.data_dir,
            )
            return english_stop_words(self.spark)
        return (
            self.read("stop_words")
            .filter(F.col("list_name") == list_name)
            .select("word")
        )

    @cached_property
    def cleaner(self) -> TextCleaner:
        lemma_forms = self.read("lemma_forms") if self.has("lemma_forms") else None
        return TextCleaner.from_word_lists(self.stop_words("clean"), lemma_forms)

    @cached_property
    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self.read("word_vectors"))

    @property
    def preparer(self) -> Preparer:
        return Preparer(
            self.cleaner, self.encoder if self.has("word_vectors") else None
        )

    def workbench(self, *specs: FeatureSpec) -> TrainingSession:
        """Create a training session on the labelled corpus with the standard split and the given feature specs."""
        return TrainingSession.of(self.docs, self.preparer, specs)

    def saved_model(
        self, model_dir: str | None = None, calibrated: bool = False
    ) -> TextModel:
        """Load the model from `model_dir` if given, otherwise import it from model_terms and model_labels."""
        if model_dir:
            return load_model(self.spark, model_dir)
        return import_linear_model(
            self.read("model_terms"),
            self.read("model_labels"),
            self.preparer,
            calibrated,
        )

    def cells(self, *stages: str) -> DataFrame:
        """Read the stored document-label scores for the given stages."""
        return self.read("run_scores").filter(F.col("stage").isin(*stages))

    def with_truth(self, df: DataFrame) -> DataFrame:
        """Join doc_type and the ground-truth label_set on row_id, dropping rows that match no labelled document."""
        return df.join(self.docs.select("row_id", "doc_type", "label_set"), "row_id")

    @property
    def val_scores(self) -> DataFrame:
        """Each stored run's validation documents with their scores."""
        return self.with_truth(gather_scores(self.cells("val"), self.labels, RUN_KEYS))

    @property
    def val_predictions(self) -> DataFrame:
        """Each stored run's validation documents with their predicted labels (margin > 0)."""
        return self.with_truth(
            collect_predictions(self.cells("val"), self.labels, RUN_KEYS)
        )
