"""Test the distributed learners against exact single-machine solutions on synthetic data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression

from tagloom.features.vectors import FeatureShape
from tagloom.learning import boosting, linear
from tagloom.learning.base import TrainingSet
from tagloom.learning.boosting import BoostedTrees
from tagloom.learning.calibration import CalibratedSVM
from tagloom.learning.descent import LBFGSState
from tagloom.learning.linear import LinearSVM, Logistic
from tagloom.learning.per_label import PerLabelLearner
from tagloom.operators.sampling import with_stratified_folds
from tagloom.plans import blocks, bounded
from tests.brute_force import exact_scores
from tests.helpers import rows_of

SCHEMA = "row_id long, indices array<int>, weights array<double>, dense array<double>, target array<int>, row_weight double"
RNG = np.random.default_rng(11)
N_ROWS = 240
SPARSE = RNG.random((N_ROWS, 30)) * (RNG.random((N_ROWS, 30)) < 0.15)
DENSE = RNG.normal(size=(N_ROWS, 4)) / 2
SPARSE[:5], DENSE[:3] = 0, 0
FEATURES = np.hstack([SPARSE, DENSE])
SIGNAL = FEATURES @ RNG.normal(size=(34, 3)) + RNG.normal(size=(N_ROWS, 3)) / 2
# Five labels: common, uncommon, rare (three positive rows), always negative and always positive.
TARGET = np.column_stack(
    [
        SIGNAL > np.sort(SIGNAL, axis=0)[[120, 210, 236], range(3)],
        [[False, True]] * N_ROWS,
    ]
)
ONES = np.ones(N_ROWS)


def make_training_set(spark, sparse=SPARSE, dense=DENSE, target=TARGET, weights=None):
    weights = np.ones(len(target)) if weights is None else weights.astype(float)
    sparse_fields = [
        (np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in sparse
    ]
    other_fields = zip(dense.tolist(), target.astype(int).tolist(), weights.tolist())
    rows = [
        (row_id, *sparse_fields[row_id], *fields)
        for row_id, fields in enumerate(other_fields)
    ]
    return TrainingSet(
        spark.createDataFrame(rows, SCHEMA),
        FeatureShape(sparse.shape[1], dense.shape[1]),
        target.shape[1],
    )


def collect_score_matrix(classifier, training):
    return np.array(
        [
            vector
            for _, vector in rows_of(
                classifier.score(training.rows).select("row_id", "score_vector")
            )
        ]
    )


def assert_matches_exact_scores(scores, cost_fn, loss, tolerance):
    for label in range(3):
        y_true = TARGET[:, label]
        assert (
            np.abs(
                scores[:, label]
                - exact_scores(FEATURES, y_true, cost_fn(y_true), FEATURES, loss)
            ).max()
            < tolerance
        )
    assert np.all(scores[:, 3:] == ([-1, 1] if loss == "hinge" else [0, 1]))


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark)


def test_logistic_regression_matches_exact_solution(training):
    assert_matches_exact_scores(
        collect_score_matrix(Logistic(c=2).fit(training), training),
        lambda _: 2 * ONES,
        "log",
        0.002,
    )


def test_svm_sweep_matches_exact_solution_for_each_c(training):
    for c, model in zip((0.01, 1), LinearSVM().fit_each(training, (0.01, 1))):
        assert_matches_exact_scores(
            collect_score_matrix(model, training), lambda _: c * ONES, "hinge", 0.05
        )


def test_balanced_svm_weights_classes_equally(training):
    def compute_balanced_weights(y_true):
        return np.where(y_true, 0.5 / y_true.mean(), 0.5 / (1 - y_true.mean()))

    assert_matches_exact_scores(
        collect_score_matrix(LinearSVM(balanced=True).fit(training), training),
        compute_balanced_weights,
        "hinge",
        0.05,
    )


def test_row_weights_are_equivalent_to_duplicated_rows(spark, training):
    repeat_counts = np.where(TARGET[:, 1], 5, 1)
    repeated = make_training_set(
        spark,
        *(
            np.repeat(matrix, repeat_counts, axis=0)
            for matrix in (SPARSE, DENSE, TARGET)
        ),
    )
    weighted = make_training_set(spark, weights=repeat_counts)
    weighted_scores, repeated_scores = (
        collect_score_matrix(Logistic().fit(dataset), training)
        for dataset in (weighted, repeated)
    )
    assert np.abs(weighted_scores - repeated_scores).max() < 0.002


def test_multilevel_tree_aggregation_matches_exact_solution(training, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 40)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    repartitioned = replace(training, rows=training.rows.repartition(6))
    assert_matches_exact_scores(
        collect_score_matrix(Logistic().fit(repartitioned), training),
        lambda _: ONES,
        "log",
        0.002,
    )


def test_fit_recovers_from_cache_eviction_before_every_pass(training, monkeypatch):
    original_total = blocks.Blocks.total

    def evict_and_aggregate(self, *args):
        self._frame.unpersist(blocking=True).persist()
        return original_total(self, *args)

    monkeypatch.setattr(blocks.Blocks, "total", evict_and_aggregate)
    assert_matches_exact_scores(
        collect_score_matrix(Logistic().fit(training), training),
        lambda _: ONES,
        "log",
        0.002,
    )


def test_labels_are_fitted_in_groups_when_weights_exceed_per_pass_limit(
    training, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_WEIGHTS_PER_PASS", 70)
    model = Logistic().fit(training)
    assert_matches_exact_scores(
        collect_score_matrix(model, training), lambda _: ONES, "log", 0.002
    )
    monkeypatch.setattr(bounded, "MAX_WEIGHT_BYTES", 100)
    with pytest.raises(bounded.TooLargeError):
        model.score(training.rows)


def test_backtracked_step_is_not_treated_as_convergence():
    state = LBFGSState(np.array([1.0, 1e-4]), lambda gradient: gradient, tolerance=0.1)
    scales = np.array([1, 1e6])
    for _ in range(3):
        state.advance(scales @ state.trial**2, 2 * scales * state.trial)
    assert np.abs(state.trial - state.best).max() < 1e-3 and not state.is_done


def test_fit_rejects_empty_training_set(training):
    with pytest.raises(ValueError, match="no training rows"):
        LinearSVM().fit(replace(training, rows=training.rows.limit(0)))


def test_calibration_matches_per_fold_platt_scaling(training):
    probabilities = collect_score_matrix(CalibratedSVM().fit(training), training)
    folds = np.array(
        [
            row[1]
            for row in rows_of(
                with_stratified_folds(training.rows, 5, 5).select("row_id", "folds")
            )
        ]
    )
    for label in range(2):
        y_true, expected = TARGET[:, label], 0
        for fold in range(1, 6):
            in_fold = folds[:, label] == fold
            design = np.column_stack(
                [
                    exact_scores(
                        FEATURES[~in_fold],
                        y_true[~in_fold],
                        ONES[~in_fold],
                        FEATURES,
                        "hinge",
                    ),
                    ONES,
                ]
            )
            targets = np.where(
                y_true[in_fold],
                (y_true[in_fold].sum() + 1) / (y_true[in_fold].sum() + 2),
                1 / ((~y_true[in_fold]).sum() + 2),
            )
            sigmoid_params = np.zeros(2)
            for _ in range(30):
                y_prob = 1 / (1 + np.exp(-design[in_fold] @ sigmoid_params))
                hessian = design[in_fold].T * (y_prob * (1 - y_prob)) @ design[in_fold]
                sigmoid_params -= np.linalg.solve(
                    hessian, design[in_fold].T @ (y_prob - targets)
                )
            expected += 1 / (1 + np.exp(-design @ sigmoid_params)) / 5
        assert np.abs(probabilities[:, label] - expected).max() < 0.02
    assert np.allclose(probabilities[:, 2:], TARGET[:, 2:].mean(axis=0))


def split_gain(gradients, curvatures, goes_right):
    node_sums = [
        (gradients[subset].sum(), curvatures[subset].sum())
        for subset in (goes_right, ~goes_right, slice(None))
    ]
    right_score, left_score, parent_score = (
        gradient**2 / (hessian + 1) for gradient, hessian in node_sums
    )
    return (
        right_score + left_score - parent_score
        if min(hessian for _, hessian in node_sums) >= 0.001
        else 0
    )


def test_tree_splits_maximize_gain_and_leaves_use_newton_step(spark):
    dense_only = make_training_set(spark, SPARSE[:, :0])
    model = BoostedTrees(n_trees=22, learning_rate=0.3, max_depth=3).fit(dense_only)
    probabilities = collect_score_matrix(model, dense_only)
    assert model.leaf_values.shape == (22, 5, 8) and np.all(
        probabilities[:, 3:] == [0, 1]
    )
    for label in range(3):
        y_true = TARGET[:, label]
        margins = ONES * np.log(y_true.mean() / (1 - y_true.mean()))
        for features, split_bins in zip(model.features[:, label], model.cuts[:, label]):
            thresholds = model.edges[features, split_bins]
            node = np.zeros(N_ROWS, int)
            y_prob = 1 / (1 + np.exp(-margins))
            for _ in range(3):
                goes_right = DENSE[np.arange(N_ROWS), features[node]] > thresholds[node]
                for in_node in node == np.unique(node)[:, None]:
                    gain = partial(
                        split_gain,
                        (y_prob - y_true)[in_node],
                        (y_prob * (1 - y_prob))[in_node],
                    )
                    best_gain = max(
                        gain(values > edge)
                        for values, edges in zip(DENSE[in_node].T, model.edges)
                        for edge in edges
                    )
                    assert gain(goes_right[in_node]) == pytest.approx(
                        best_gain, abs=1e-9
                    )
                node = 2 * node + 1 + goes_right
            margins -= (
                0.3
                * (
                    np.bincount(node, y_prob - y_true)
                    / (np.bincount(node, y_prob * (1 - y_prob)) + 1)
                )[node]
            )
        assert np.abs(probabilities[:, label] - 1 / (1 + np.exp(-margins))).max() < 1e-4


def test_trees_are_independent_of_other_labels_and_partitioning(spark, monkeypatch):
    learner = BoostedTrees(n_trees=3, max_depth=3)
    baseline = make_training_set(spark, SPARSE[:, :0])
    expected = collect_score_matrix(learner.fit(baseline), baseline)[:, 1]
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 70)
    relabelled = make_training_set(
        spark, SPARSE[:, :0], target=np.column_stack([TARGET[::-1, 0], TARGET[:, 1]])
    )
    assert collect_score_matrix(learner.fit(relabelled), relabelled)[
        :, 1
    ] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("rows_per_task", [N_ROWS, 70])
def test_histogram_subtraction_and_joint_histograms_produce_same_trees(
    spark, monkeypatch, rows_per_task
):
    # Non-uniform weights prevent ties between splits. The third feature is left unpaired in the joint histograms.
    dataset = make_training_set(
        spark,
        SPARSE[:, :0],
        DENSE[:, :3],
        weights=np.random.default_rng(4).uniform(1, 2, N_ROWS),
    )
    learner = BoostedTrees(n_trees=3, max_depth=3, n_bins=6)
    expected = collect_score_matrix(learner.fit(dataset), dataset)
    monkeypatch.setattr(boosting, "MIN_ROWS_TO_SUBTRACT", 1)
    monkeypatch.setattr(boosting, "_ROWS_PER_JOINT_CELL", 0)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", rows_per_task)
    assert collect_score_matrix(learner.fit(dataset), dataset) == pytest.approx(
        expected, abs=1e-9
    )


def test_single_partition_job_count_does_not_grow_with_tree_count(spark):
    dataset = make_training_set(spark, SPARSE[:, :0])
    sc = spark.sparkContext

    def count_jobs(n_trees):
        sc.setLocalProperty("spark.jobGroup.id", f"{n_trees} trees")
        try:
            BoostedTrees(n_trees=n_trees).fit(dataset)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"{n_trees} trees"))

    assert 0 < count_jobs(3) == count_jobs(1)


def test_trees_learn_nonlinear_decision_boundary(spark):
    points = np.random.default_rng(2).normal(size=(1_200, 2))
    in_circle = (np.linalg.norm(points, axis=1) < 1)[:, None]
    splits = (slice(900), slice(900, None))
    train, held_out = (
        make_training_set(spark, points[split, :0], points[split], in_circle[split])
        for split in splits
    )
    model = BoostedTrees(n_trees=12, learning_rate=0.5).fit(train)
    assert (
        (collect_score_matrix(model, held_out) > 0.5) == in_circle[900:]
    ).mean() > 0.95


def test_trees_reject_sparse_features(training):
    with pytest.raises(ValueError, match="dense features"):
        BoostedTrees().fit(training)


def test_per_label_learner_supports_spark_ml_classifiers(training):
    logistic = LogisticRegression(regParam=1 / N_ROWS, standardization=False)
    assert_matches_exact_scores(
        collect_score_matrix(PerLabelLearner(logistic).fit(training), training),
        lambda _: ONES,
        "log",
        0.002,
    )
    margins = collect_score_matrix(
        PerLabelLearner(LinearSVC(maxIter=10)).fit(training), training
    )
    assert ((margins > 0) == TARGET).mean() > 0.9 and np.all(margins[:, 3:] == [-1, 1])
