"""Tests of language identification against a reference naive Bayes classifier and on held-out documents."""

import math
import random
import re
import string
from collections import Counter

import pytest

from tagloom.llm.jobs import identify_languages
from tagloom.llm.language import fit_language_identifier
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, fold, read_rows, write_tables

TRAINING_EXAMPLES = [
    ("The cat sat on the mat.", "en"),
    ("With those things", "en"),
    ("Die Katze sitzt auf der Straße", "de"),
]


def ngrams(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = [
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    return [gram for gram in grams if gram != " "]


def test_posteriors_match_reference_naive_bayes(spark):
    counts = {
        lang: Counter(
            ngrams(" ".join(text for text, label in TRAINING_EXAMPLES if label == lang))
        )
        for lang in ("de", "en")
    }
    vocab = set().union(*counts.values())
    text = "SAT, die… zzz"
    joint = {}
    for lang, prior in (("de", 1 / 3), ("en", 2 / 3)):
        total = counts[lang].total() + 0.1 * len(vocab)
        likelihood = math.prod(
            (counts[lang][gram] + 0.1) / total for gram in ngrams(text) if gram in vocab
        )
        joint[lang] = prior * likelihood**0.25
    model = fit_language_identifier(
        spark.createDataFrame(TRAINING_EXAMPLES, "text string, lang string")
    )
    row = model.identify(spark.createDataFrame([(text,)], "text string")).first()
    assert row.lang_pred == max(joint, key=joint.get)
    assert row.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), abs=1e-5
    )


def test_job_matches_reference_naive_bayes_on_every_document(spark, tmp_path):
    rng = random.Random(29)
    weights = {"de": [5, 4, 3, 3], "en": [3, 4, 5, 3], "fr": [4, 5, 3, 3]}
    labels = rng.choices(list(weights), k=60)
    documents = [
        (n, "a" + "".join(rng.choices("abé ", weights[label], k=12)), label)
        for n, label in enumerate(labels)
    ]
    train_texts = {
        lang: [text for n, text, label in documents if label == lang and fold(n) != 0]
        for lang in weights
    }
    counts_by_lang = {
        lang: Counter(ngrams(" ".join(texts))) for lang, texts in train_texts.items()
    }
    vocab = set().union(*counts_by_lang.values())
    for row in identify_languages(
        spark, write_tables(tmp_path, documents=documents)
    ).collect():
        grams, joint = [
            gram for gram in ngrams(documents[row.doc_id][1]) if gram in vocab
        ], {}
        for lang, counts in counts_by_lang.items():
            likelihood = math.prod(
                (counts[gram] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for gram in grams
            )
            joint[lang] = len(train_texts[lang]) * likelihood**0.25
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-5
        )


def test_model_is_independent_of_count_flush_frequency(spark):
    docs = spark.createDataFrame(
        [*TRAINING_EXAMPLES, ("1 2", "fr"), *TRAINING_EXAMPLES],
        "text string, lang string",
    )
    baseline = fit_language_identifier(docs)
    small_buffer = fit_language_identifier(docs.coalesce(1), cells_per_task=1)
    assert baseline.languages == small_buffer.languages == ("de", "en")
    assert (baseline.log_priors == small_buffer.log_priors).all()
    assert (baseline.log_probabilities == small_buffer.log_probabilities).all()


def test_accuracy_on_held_out_documents(spark, small_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_rows(small_dir, "documents")}
    held_out = identify_languages(spark, small_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if fold(doc_id) == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_handles_edge_cases_and_does_not_learn_held_out_languages(spark, tmp_path):
    held_out_id = next(doc_id for doc_id in range(100) if fold(doc_id) == 0)
    documents = [*EDGE_CASE_DOCUMENTS, (held_out_id, "qqq xxx", "unseen", "web")]
    rows = identify_languages(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert len(rows) == len(documents) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert {row.lang_pred for row in rows} == {"und", "en"}


def test_ties_break_alphabetically_and_low_confidence_texts_are_rejected(spark):
    rows = [("same", "fr"), ("same", "de"), ("same", "es"), ("?", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_identifier(docs)
    assert set(model.identify(docs).select("text", "lang_pred").collect()) == {
        ("?", "und"),
        ("same", "de"),
    }
    assert model.keep_recognised(docs).count() == 0
    assert fit_language_identifier(docs.limit(0)).keep_recognised(docs).count() == 3


@pytest.mark.parametrize("learned", [("en",), ("de", "en", "es", "fr")])
def test_rejects_out_of_distribution_texts_and_keeps_recognised_ones(
    spark, small_dir, learned
):
    rng = random.Random(3)
    known = [row[:3] for row in read_rows(small_dir, "documents") if row[2] in learned]
    # The gibberish and the foreign-language sentences are synthetic test data.
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100))
        for _ in range(2)
    ]
    outliers = [
        (-1, noise[0], None),
        (-2, noise[1], "en"),
        (-3, "Это простой текст на русском языке", "en"),
        (
            -4,
            "Szybki brązowy lis przeskakuje nad leniwym psem każdego dnia wczesnym rankiem",
            None,
        ),
    ]
    docs = spark.createDataFrame(
        [*known, *outliers], "doc_id bigint, text string, lang string"
    )
    model = fit_language_identifier(docs)
    confident_ids = {
        row.doc_id
        for row in model.identify(docs).filter("score >= 0.8 and doc_id >= 0").collect()
    }
    assert {
        row.doc_id for row in model.keep_recognised(docs).collect()
    } == confident_ids
