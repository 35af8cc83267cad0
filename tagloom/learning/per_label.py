"""One-vs-rest multi-label learning with any binary Spark ML classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import Classifier as BinaryClassifier
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.features.vectors import FeatureShape, to_ml_vector
from tagloom.learning.base import TrainingSet
from tagloom.plans.parallel import map_concurrently
from tagloom.plans.storage import cached


@dataclass(frozen=True)
class PerLabelModels:
    """A pipeline with one stage per label, where stage i outputs _score_i. Single-class labels get a constant score."""

    stages: PipelineModel
    shape: FeatureShape
    boundary: float

    def score(self, features: DataFrame) -> DataFrame:
        def get_positive_class_score(label_idx: int, stage: Transformer) -> Column:
            column = F.col(f"_score_{label_idx}")
            return (
                column
                if isinstance(stage, SQLTransformer)
                else vector_to_array(column)[1]
            )

        scored = self.stages.transform(
            features.withColumn("_features", to_ml_vector(self.shape))
        )
        scores = [
            get_positive_class_score(*indexed_stage)
            for indexed_stage in enumerate(self.stages.stages)
        ]
        return scored.select(*features.columns, F.array(*scores).alias("score_vector"))


@dataclass(frozen=True)
class PerLabelLearner:
    """Fits a copy of `classifier` for each label. Scores are probabilities if supported, otherwise margins.

    Each label requires separate passes over the data, so prefer a built-in learner where possible.
    """

    classifier: BinaryClassifier

    def fit(self, training: TrainingSet) -> PerLabelModels:
        is_probabilistic = isinstance(self.classifier, ProbabilisticClassifier)
        vectors = training.rows.select(
            to_ml_vector(training.shape).alias("_features"), "target", "row_weight"
        )

        def fit_label(label_idx: int) -> Transformer:
            score_col = f"_score_{label_idx}"
            train_df = vectors.withColumn("_label", F.col("target")[label_idx])
            min_label, max_label = train_df.agg(
                F.min("_label"), F.max("_label")
            ).first()
            if min_label == max_label:
                constant_score = max_label if is_probabilistic else 2 * max_label - 1
                return SQLTransformer(
                    statement=f"SELECT *, double({constant_score}) AS {score_col} FROM __THIS__"
                )
            columns = {
                "featuresCol": "_features",
                "labelCol": "_label",
                "weightCol": "row_weight",
                "predictionCol": "",
                "rawPredictionCol": "" if is_probabilistic else score_col,
                "probabilityCol": score_col,
            }
            param_map = {
                param: columns[param.name]
                for param in self.classifier.params
                if param.name in columns
            }
            return self.classifier.fit(train_df, param_map)

        with cached(vectors):
            stages = map_concurrently(
                vectors.sparkSession, fit_label, range(training.n_labels)
            )
        return PerLabelModels(
            PipelineModel(stages), training.shape, 0.5 if is_probabilistic else 0.0
        )
