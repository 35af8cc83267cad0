"""The standard ablation study: sixteen experiments on the same split, each varying one factor."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.features.featurizer import (
    EMBEDDING,
    FUSED,
    TFIDF_SVD,
    TFIDF_MINIMAL,
    NO_FEATURES,
    TFIDF,
    TFIDF_WITH_BIGRAMS,
    TFIDF_WITH_DOC_TYPE,
    FeatureSpec,
)
from tagloom.learning.baseline import CommonestLabels
from tagloom.learning.boosting import BoostedTrees
from tagloom.learning.linear import C_GRID, LinearSVM, Logistic
from tagloom.learning.model import TextModel
from tagloom.learning.store import load_model, save_model
from tagloom.learning.workbench import Recipe, ThresholdRule, Trial, TrainingSession
from tagloom.operators.evaluation import mark_best
from tagloom.plans.parallel import map_concurrently
from tagloom.sources import files
from tagloom.sources.experiment_log import ExperimentLog
from tagloom.sources.outputs import OutputFolder, write_output

logger = logging.getLogger(__name__)

# For fits that may need more iterations to converge, such as those on dense features.
HIGH_MAX_ITER_SVM = LinearSVM(max_iter=3_000)
RECOMMENDED_RECIPE = Recipe(FUSED, HIGH_MAX_ITER_SVM, "hamming").with_c(0.1)
OVERSAMPLED_RECIPE = replace(RECOMMENDED_RECIPE, oversample=True)


@dataclass(frozen=True)
class Experiment:
    """Configuration for one experiment in a study.

    Any `c_values` are grid-searched. An experiment with a `parent` inherits its C or, with `reuses_model`,
    its fitted classifier, so that only the thresholds are retuned. `scores_out_of_fold` stores out-of-fold
    scores even if threshold tuning does not need them.
    """

    description: str
    change_note: str
    recipe: Recipe
    c_values: tuple[float, ...] = ()
    parent: int | None = None
    reuses_model: bool = False
    scores_out_of_fold: bool = False


def _build_tuned_recipe(
    features: FeatureSpec, rule: ThresholdRule = "hamming"
) -> Recipe:
    return Recipe(
        features, HIGH_MAX_ITER_SVM if features.embedding else LinearSVM(), rule
    )


EXPERIMENTS = {
    0: Experiment(
        "commonest labels", "starting point", Recipe(NO_FEATURES, CommonestLabels())
    ),
    1: Experiment("words, logistic", "first learned model", Recipe(TFIDF, Logistic())),
    2: Experiment(
        "words and pairs, logistic",
        "word pairs added",
        Recipe(TFIDF_WITH_BIGRAMS, Logistic()),
    ),
    3: Experiment("words, SVM", "margin classifier", Recipe(TFIDF)),
    4: Experiment(
        "words, balanced SVM",
        "classes weigh the same",
        Recipe(TFIDF, LinearSVM(balanced=True)),
    ),
    5: Experiment("words, SVM, best C", "C searched", Recipe(TFIDF), c_values=C_GRID),
    6: Experiment(
        "words, SVM, tuned",
        "thresholds from validation rows",
        _build_tuned_recipe(TFIDF),
        parent=5,
        reuses_model=True,
    ),
    7: Experiment(
        "words and type, SVM, tuned",
        "one-hot type added",
        _build_tuned_recipe(TFIDF_WITH_DOC_TYPE),
        parent=5,
    ),
    8: Experiment(
        "embedding, SVM, tuned",
        "embedding instead of words",
        _build_tuned_recipe(EMBEDDING),
        parent=5,
    ),
    9: Experiment(
        "fused, SVM, tuned",
        "words and embedding joined",
        _build_tuned_recipe(FUSED),
        parent=5,
    ),
    10: Experiment(
        "latent coordinates, boosted trees",
        "non-linear learner",
        Recipe(TFIDF_SVD, BoostedTrees()),
    ),
    11: Experiment(
        "minimal text, SVM",
        "only markup and case cleaned",
        Recipe(TFIDF_MINIMAL),
        parent=5,
    ),
    12: Experiment(
        "words, SVM, tuned",
        "tuned out of fold",
        _build_tuned_recipe(TFIDF, "out_of_fold"),
        parent=5,
        reuses_model=True,
    ),
    13: Experiment(
        "fused, SVM, best C, tuned",
        "C searched again",
        _build_tuned_recipe(FUSED),
        c_values=C_GRID,
    ),
    14: Experiment(
        "fused, oversampled SVM, tuned",
        "rare-label rows repeated",
        OVERSAMPLED_RECIPE,
        parent=13,
    ),
    15: Experiment(
        "fused, SVM, tuned",
        "thresholds maximise F1",
        _build_tuned_recipe(FUSED, "f1"),
        parent=13,
        reuses_model=True,
    ),
}
# Each experiment's run name in run_scores. Matches the name of the job that fits the same model, if any.
RUN_NAMES = {
    0: "topk_baseline",
    1: "train_logreg",
    2: "train_logreg_bigrams",
    3: "train_linear_svm",
    4: "train_balanced_svm",
    5: "sweep_c",
    6: "sweep_c_tuned",
    7: "train_svm_with_type",
    8: "train_embedding_svm",
    9: "train_fused_svm",
    10: "train_boosted_trees",
    11: "minimal_text_svm",
    12: "oof_thresholds",
    13: "sweep_c_fused",
    14: "train_oversampled_svm",
    15: "sweep_c_fused_f1",
}


def write_run_scores(out: OutputFolder, run_name: str, scores: DataFrame) -> None:
    """Overwrite the `run_name` partition of the run_scores table."""
    write_output(
        out.spark,
        scores.write.format("parquet"),
        f"{out.table_path('run_scores')}/run_name={run_name}",
    )


class Study:
    """Runs experiments and stores their models, scores, results and log in one directory.

    An experiment is complete once it is logged, which happens after all its other outputs are
    written. An interrupted study can therefore resume without rerunning completed experiments.
    """

    STUDY_ID = 1

    def __init__(
        self,
        spark: SparkSession,
        out: OutputFolder,
        experiments: Mapping[int, Experiment] = EXPERIMENTS,
    ):
        self.spark = spark
        self.out = out
        self.experiments = experiments
        self.log = ExperimentLog(spark, out.table_path("study_log"))
        self._log_lock = threading.Lock()

    def finished(self) -> list[int]:
        in_study = (F.col("study_id") == self.STUDY_ID) & F.col("exp_no").isin(
            list(self.experiments)
        )
        logged = self.log.read().filter(in_study).select("exp_no").distinct()
        return sorted(row.exp_no for row in logged.take(len(self.experiments)))

    def pending(self, requested: Iterable[int] | None = None) -> list[int]:
        """Return the unfinished experiments among `requested` (default: all) and their ancestors."""
        required = set()
        for exp_no in self.experiments if requested is None else requested:
            if exp_no not in self.experiments:
                raise ValueError(f"there is no experiment {exp_no}")
            while exp_no is not None:
                required.add(exp_no)
                exp_no = self.experiments[exp_no].parent
        return sorted(required.difference(self.finished()))

    def feature_specs(self, exp_nos: Iterable[int]) -> list[FeatureSpec]:
        return [self.experiments[exp_no].recipe.features for exp_no in exp_nos]

    def bind_to(self, corpus: DataFrame, *settings: object) -> None:
        """Record a checksum of the corpus and settings. Raise if completed experiments used different inputs."""
        stats = corpus.agg(
            F.count("*"),
            F.bit_xor(F.xxhash64("row_id", "doc_type", "text", "label_set")),
        ).first()
        checksum = str((*stats, *settings))
        path = self.out.path("_corpus_checksum")
        if (
            files.exists(self.spark, path)
            and files.read_text(self.spark, path) != checksum
            and self.finished()
        ):
            raise ValueError(
                f"the study in {self.out.root} ran on other documents or settings; choose a new folder"
            )
        files.write_text(self.spark, path, checksum)

    def run(
        self,
        session: TrainingSession,
        pending: list[int],
        unlabelled: DataFrame | None = None,
    ) -> None:
        """Run the `pending` experiments concurrently, each after its parent. Each also scores any `unlabelled` rows."""
        parents = {exp_no: self.experiments[exp_no].parent for exp_no in pending}

        def run_with_children(exp_no: int) -> None:
            self._record(
                exp_no, *self._fit(session, self.experiments[exp_no]), unlabelled
            )
            map_concurrently(
                self.spark,
                run_with_children,
                [child for child in pending if parents[child] == exp_no],
            )

        map_concurrently(
            self.spark,
            run_with_children,
            [root for root in pending if parents[root] not in pending],
        )

    def comparison(self) -> DataFrame:
        """Return the validation results of completed experiments, with the best one flagged."""
        return mark_best(self._results(*self.finished()), "exp_no")

    def model(self, exp_no: int) -> TextModel:
        return load_model(self.spark, self._model_path(exp_no))

    def _fit(
        self, session: TrainingSession, experiment: Experiment
    ) -> tuple[Trial, float | None]:
        """Fit and validate the experiment's model, returning the trial and the C value used."""
        recipe, fitted_model = experiment.recipe, None
        if experiment.c_values:
            sweep = session.sweep(recipe, experiment.c_values)
            return sweep.best, sweep.best_c
        if experiment.parent is not None:
            recipe = recipe.with_c(self._results(experiment.parent).first().c)
        if experiment.reuses_model:
            fitted_model = load_model(
                self.spark,
                self._model_path(experiment.parent),
                session.preparer.encoder,
            )
        trial = session.run(recipe, fitted_model)
        if experiment.scores_out_of_fold and trial.out_of_fold is None:
            trial = replace(trial, out_of_fold=session.out_of_fold_scores(recipe))
        return trial, getattr(recipe.learner, "c", None)

    def _record(
        self, exp_no: int, trial: Trial, c: float | None, unlabelled: DataFrame | None
    ) -> None:
        experiment = self.experiments[exp_no]
        save_model(self.spark, trial.model, self._model_path(exp_no))
        write_run_scores(
            self.out,
            RUN_NAMES.get(exp_no, f"study_{exp_no}"),
            trial.score_cells(unlabelled),
        )
        result = trial.metrics().select(
            F.lit(exp_no).alias("exp_no"),
            F.lit(experiment.description).alias("description"),
            F.lit(experiment.change_note).alias("change_note"),
            F.lit(c).cast("double").alias("c"),
            F.lit(experiment.recipe.thresholds).alias("threshold_rule"),
            "*",
        )
        saved_result = self.out.write(f"experiments/{exp_no}/result", result)
        with self._log_lock:
            self.log.append_results(saved_result, self.STUDY_ID)
        logger.info("finished experiment %d: %s", exp_no, experiment.description)

    def _results(self, *exp_nos: int) -> DataFrame:
        return self.spark.read.parquet(
            *[self.out.table_path(f"experiments/{exp_no}/result") for exp_no in exp_nos]
        )

    def _model_path(self, exp_no: int) -> str:
        return self.out.path(f"experiments/{exp_no}/model")
