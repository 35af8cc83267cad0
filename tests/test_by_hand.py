"""Test reports on a small synthetic dataset against hand-computed results, including ties."""

import math
from datetime import datetime

import pytest

from tagloom.jobs import audit, labels, profile
from tests.awkward_tables import EMBEDDING_DIM, write_edge_case_tables
from tests.helpers import rows_of

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)
LABELLED = [
    (1, "x", "Bid", "pump well well", "A", "A"),
    (2, "x", "Bid", "<b>pump</b> road", "B", None, "A"),
    (3, "X", "Bid", None),
    (4, "X", "Bid", "road"),
    (5, None, "Bid", "zinc", "A"),
]
UNLABELLED = [
    (11, "x", "New", "well pump"),
    (12, "x", None, "pump well well"),
    (13, "X", "", None),
]
SCORES = {
    ("r", "val", "A"): {1: 0.9, 2: -0.5, 3: 0.3, 4: 0.3},
    ("r", "oof", "A"): {5: 0.0},
    ("s", "val", "A"): {2: 0.1, 3: math.nan, 5: 0.0},
    ("s", "val", "B"): {2: 2.0},
}
# entry_id, exp_no, hamming_loss, the other four metrics, logged_at
LOG = [
    (1, 3, 0.2, 0.5, LATE),
    (2, 1, 0.2, 0.4, EARLY),
    (3, 1, 0.2, 0.5, EARLY),
    (4, 3, 0.8, None, EARLY),
]


def candidate(grid_idx):
    return -1 + 2 * grid_idx / 49


def assert_rows(df, expected):
    assert rows_of(df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    curves = [(1.0, 0.0)] * 4 + [(0.0, 0.0)]
    return write_edge_case_tables(
        tmp_path_factory.mktemp("by_hand"),
        labelled_docs=LABELLED,
        unlabelled_docs=UNLABELLED,
        run_scores=[
            (row_id, *key, score, EARLY)
            for key, scores in SCORES.items()
            for row_id, score in scores.items()
        ]
        * 2,
        study_log=[
            (entry_id, 7, exp_no, "d", "", loss, *[metric] * 4, logged_at)
            for entry_id, exp_no, loss, metric, logged_at in LOG
        ],
        model_terms=[
            ("pump", 1.0, [("A", 1.0), ("B", -1.0)]),
            ("well", 1.0, [("A", 1.0)]),
        ],
        model_labels=[
            (label, 0.0, 1.0, [0.0] * EMBEDDING_DIM, curves) for label in "AB"
        ],
    )


def test_id_audits(spark, data_dir):
    expected_duplicates = [
        ("labelled", "X", 2, 1, 3),
        ("labelled", "x", 2, 2, 1),
        ("unlabelled", "x", 2, 2, 11),
    ]
    assert rows_of(audit.duplicate_ids(spark, data_dir)) == expected_duplicates
    expected_overlap = [
        ("X", 2, 1, None, None, False, 0),
        ("x", 2, 2, "pump well well", "well pump", False, 1),
    ]
    assert rows_of(audit.overlap_text_compare(spark, data_dir)) == expected_overlap


def test_label_cooccurrence_and_top_terms(spark, data_dir):
    matrix = [("A", "A", 0), ("A", "B", 1), ("B", "A", 1), ("B", "B", 0)]
    assert rows_of(labels.label_cooccurrence(spark, data_dir)) == matrix
    top_terms_a = [
        ("A", 1, "pump", 2),
        ("A", 2, "well", 2),
        ("A", 3, "road", 1),
        ("A", 4, "zinc", 1),
    ]
    top_terms_b = [("B", 1, "pump", 1), ("B", 2, "road", 1)]
    assert (
        rows_of(profile.top_terms_per_label(spark, data_dir))
        == top_terms_a + top_terms_b
    )
