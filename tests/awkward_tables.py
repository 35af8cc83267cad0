"""A small test dataset of edge cases that break naive implementations.

All texts, labels and scores are synthetic, and much of the text is deliberately malformed.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TOPICS = {
    "1.1 - Wells, pumps": ["well", "wells", "pump", "water"],
    '1.1 - The "same" code': ["pipe", "pipes", "valve"],
    "1.10 - Cafés - and markets": ["market", "café", "stall"],
    "no code": ["fever", "nurse", "clinics"],
    "": ["road", "bridge"],
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z} - wide": ["school", "teacher"],
    "\N{AMBULANCE} - beyond the basic plane": ["siren", "rescue"],
    **{f"9.{n} - Rare {n}": [] for n in range(5)},
}
LABELS = list(TOPICS)
FILLER_WORDS = [
    "the",
    "and",
    "report",
    "annual",
    "oxen",
    "others",
    "district",
    "x_ray",
    "2025",
    "under-five",
    "don't",
]
TYPES = (
    ["Award"] * 4
    + ["Bid Notice"] * 3
    + ["AWARD", "Bid Notice ", "Call/Offer", "Two\tparts", "", None]
)
IDS = ["hot"] * 6 + ["HOT", "hot ", "007", "7", "", None, None, "a", "b", "c", "d", "e"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\xa0\x85",
    "123 !!",
    "the and",
    "<p>&nbsp;</p>",
    "<SCRIPT type='x'>var well = \"</p>\";</script>pump<!-- <b>water</b> --><style>p > b {}</STYLE >",
    '<img alt="dose > 5">fever <5 & nurse &amp;lt; &#115;tall caf&#xE9; &unknown; <a class=more',
    "See https://example.org/x?y=1 and WWW.example.org now, awww! http www",
    "cafe\N{COMBINING ACUTE ACCENT} Велмора 療站 \N{AMBULANCE} the\x92s well\xa0pump\x85water\N{EM SPACE}road",
    "<b>" + "pump\N{AMBULANCE} " * 400 + "</b>rescue",
    "x" * 10,
    "y" * 100,
]
START_TIME = datetime(2025, 3, 1, 23, 30)
EMBEDDING_DIM = 384

STRING = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
DOCUMENT_SCHEMA = {
    "row_id": LONG,
    "unique_id": STRING,
    "doc_type": STRING,
    "text": STRING,
}
METRICS = ("hamming_loss", "f1_micro", "f1_macro", "jaccard", "exact_match")
SCHEMAS = {
    "labelled_docs": DOCUMENT_SCHEMA | {f"label_{n}": STRING for n in range(1, 13)},
    "unlabelled_docs": DOCUMENT_SCHEMA | {"published_at": TIME},
    "csv_exports": {"file_id": LONG, "file_name": STRING, "content": pa.binary()},
    "run_scores": {"row_id": LONG, "run_name": STRING, "stage": STRING}
    | {"label": STRING, "score": DOUBLE, "scored_at": TIME},
    "study_log": {"entry_id": LONG, "study_id": LONG, "exp_no": pa.int32()}
    | {
        "description": STRING,
        "change_note": STRING,
        **dict.fromkeys(METRICS, DOUBLE),
        "logged_at": TIME,
    },
    "stop_words": {"word": STRING, "list_name": STRING},
    "lemma_forms": {"form": STRING, "lemma": STRING},
    "word_vectors": {"word": STRING, "embedding": pa.list_(pa.float32())},
    "model_terms": {
        "term": STRING,
        "idf": DOUBLE,
        "weights": pa.list_(pa.struct({"label": STRING, "weight": DOUBLE})),
    },
    "model_labels": {
        "label": STRING,
        "intercept": DOUBLE,
        "threshold": DOUBLE,
        "dense_weights": pa.list_(DOUBLE),
        "sigmoids": pa.list_(pa.struct({"slope": DOUBLE, "shift": DOUBLE})),
    },
}


def write_edge_case_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all tables to `data_dir` and return its path. `overrides` replaces the rows of the named tables."""
    for name, rows in (_generate_tables(random.Random(7)) | overrides).items():
        records = [dict(zip(SCHEMAS[name], row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _text(rng: random.Random, labels: list[str]) -> str:
    words = rng.choices(FILLER_WORDS, k=rng.randint(2, 12))
    for label in labels:
        words += rng.choices(TOPICS[label] or FILLER_WORDS, k=rng.randint(1, 5))
    rng.shuffle(words)
    return rng.choice(["{}", "<p>{}</p>", " <DIV>{}<BR />"]).format(
        " ".join(words).capitalize()
    )


def _generate_labelled_docs(rng: random.Random) -> list[tuple]:
    rows = []
    for index, row_id in enumerate([-5, 0, 2**40, *range(3, 300, 3)]):
        labels = (
            LABELS
            if index == 20
            else rng.sample(LABELS[:7], rng.choice([0, 1, 1, 2, 2, 3]))
        )
        label_values = (labels + labels[:1] + [None] * 12)[:12]
        rng.shuffle(label_values)
        text = (
            EDGE_CASE_TEXTS[index]
            if index < len(EDGE_CASE_TEXTS)
            else _text(rng, labels)
        )
        rows.append((row_id, rng.choice(IDS), rng.choice(TYPES), text, *label_values))
    return rows + [(1_000 + i, *rows[30][1:]) for i in range(8)]


def _generate_unlabelled_docs(rng: random.Random, labelled: list[tuple]) -> list[tuple]:
    texts = EDGE_CASE_TEXTS + [_text(rng, rng.sample(LABELS, 2)) for _ in range(20)]
    documents = [
        (rng.choice([*IDS, "new"]), rng.choice([*TYPES, "Circular"]), text)
        for text in texts
    ]
    documents += [row[1:4] for row in labelled[28:33]] * 2
    return [
        (
            row_id,
            *document,
            (
                None
                if row_id % 9 == 0
                else START_TIME + timedelta(minutes=rng.randint(0, 5_000))
            ),
        )
        for row_id, document in enumerate(documents)
    ]


def _generate_run_scores(
    rng: random.Random, labelled: list[tuple], unlabelled: list[tuple]
) -> list[tuple]:
    edge_case_scores = [None, math.nan, -1.0, 0.0, 1.0, math.inf, -math.inf, 1e9]
    stages = {"val": labelled[:60], "oof": labelled[60:], "test": [*unlabelled, (777,)]}
    runs = {
        "a": stages,
        "B": {"val": [*labelled[30:90], (888,)], "test": unlabelled},
        "only test": {"test": unlabelled},
    }
    rows = []
    for run, run_stages in runs.items():
        for stage, docs in run_stages.items():
            for doc in docs:
                for label in rng.sample(
                    [*LABELS, "withdrawn"], rng.choice([1, 6, 10, 13])
                ):
                    margin = round(rng.gauss(0.4 if label in doc[4:] else -0.6, 0.5), 1)
                    score = (
                        rng.choice(edge_case_scores) if rng.random() < 0.15 else margin
                    )
                    rows.append((doc[0], run, stage, label, score, START_TIME))
    # A run with a single document that every candidate threshold misclassifies, and a document with too many labels.
    rows += [
        (labelled[20][0], "single", stage, LABELS[0], -3.0, START_TIME)
        for stage in ("val", "oof")
    ]
    rows += [
        (unlabelled[0][0], "single", "test", label, 2.0, START_TIME) for label in LABELS
    ]
    rows += [
        (unlabelled[1][0], "single", "test", label, -2.0, START_TIME)
        for label in LABELS
    ]
    rows += [(unlabelled[2][0], "single", "test", "withdrawn", 2.0, START_TIME)]
    return rows + rng.sample(rows, 50) + [rows[3]] * 200


def _generate_study_log(rng: random.Random) -> list[tuple]:
    def make_entry(study_id: int, metric_values: list) -> tuple:
        metrics = [rng.choice(metric_values) for _ in METRICS]
        logged_at = START_TIME + timedelta(hours=rng.randint(0, 2))
        exp_no = rng.randint(0, 15)
        description = rng.choice(["words", None])
        note = rng.choice(["", None, "note"])
        return study_id, exp_no, description, note, *metrics, logged_at

    entries = [
        make_entry(
            rng.choice([1, 1, 1, 2, 2**35]),
            [0.0, 0.05, 0.05, 0.07, 0.5, None, math.nan],
        )
        for _ in range(120)
    ]
    entries += [
        make_entry(3, [None, math.nan]),
        make_entry(4, [0.0]),
        make_entry(4, [0.0]),
    ]
    return [(2 * index, *fields) for index, fields in enumerate(entries)]


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_vector(scale: float) -> list[float]:
        return [rng.gauss(0, scale) for _ in range(EMBEDDING_DIM)]

    def make_weights(term: str) -> list[tuple]:
        labels = rng.sample([*LABELS, "other"], 0 if term == "report" else 9)
        return [
            (label, rng.gauss(2 * (term in TOPICS.get(label, [])), 0.3))
            for label in labels
        ]

    labelled = _generate_labelled_docs(rng)
    unlabelled = _generate_unlabelled_docs(rng, labelled)
    words = sorted(
        {word for topic in TOPICS.values() for word in topic}
        | {"the", "2025", "x_ray", "велмора", "a"}
    )
    sigmoids = [(rng.uniform(2, 4), rng.uniform(-1, 1)) for _ in range(20)]
    return {
        "labelled_docs": labelled,
        "unlabelled_docs": unlabelled,
        "csv_exports": [(1, "one.csv", b"Unique ID,Type,Text\n1,Award,water\n")],
        "run_scores": _generate_run_scores(rng, labelled, unlabelled),
        "study_log": _generate_study_log(rng),
        "stop_words": [
            *[(word, "clean") for word in ("the", "the", "and", "other", "don't")],
            ("annual", "report"),
        ],
        "lemma_forms": [
            ("wells", "well"),
            ("pipes", "wells"),
            ("oxen", "ox"),
            ("others", "other"),
            ("and", "plus"),
            ("clinics", "health post"),
        ],
        "word_vectors": [(word, make_vector(1)) for word in words],
        "model_terms": [
            (term, rng.uniform(1, 5), make_weights(term))
            for term in [*words, "doctype_award", "report"]
        ],
        "model_labels": [
            (
                label,
                -1.0,
                rng.uniform(-0.5, 0),
                make_vector(0.1),
                rng.sample(sigmoids, 5),
            )
            for label in LABELS
        ],
    }
