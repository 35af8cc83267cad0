"""Test the label model on simulated voters and toxicity scores on held-out rows. The insults are synthetic."""

import math
import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tagloom.llm.jobs import score_toxicity
from tagloom.llm.label_model import fit_label_model
from tagloom.llm.toxicity import WORD_BUCKETS, fit_toxicity_model, sampling_rates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    fold,
    sort_rows,
    random_words,
    read_rows,
    write_tables,
)


def test_label_model_recovers_accuracies_and_discounts_duplicate_voter():
    rng = np.random.default_rng(3)
    true_labels = rng.random(50_000) < 0.2
    recalls = np.array([0.9, 0.8, 0.7, 0.85])
    votes = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], recalls, 0.03
    )
    patterns, n_docs = np.unique(
        np.column_stack([votes, votes[:, 3]]), axis=0, return_counts=True
    )
    model = fit_label_model(
        patterns, n_docs, np.zeros((2, len(patterns))), n_iterations=200
    )

    assert model.prior[1] == pytest.approx(0.2, abs=0.04)
    assert model.firing[:, 0, 0] == pytest.approx([0.03, 0.9], abs=0.12)
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert (
        (model.posterior(np.column_stack([votes, votes[:, 3]])) > 0.5) == true_labels
    ).mean() > 0.96


def test_held_out_predictions_meet_f1_threshold(spark, small_dir):
    true_labels = dict(read_rows(small_dir, "labels"))
    rows = [
        row
        for row in score_toxicity(spark, small_dir).filter("held_out").collect()
        if row.doc_id in true_labels
    ]
    true_positives = sum(row.predicted and true_labels[row.doc_id] for row in rows)
    assert (
        2 * true_positives
        >= 0.9 * sum(row.predicted + true_labels[row.doc_id] for row in rows)
        > 0
    )


def test_learns_stems_in_any_language_without_held_out_label_leakage(
    spark, tmp_path_factory
):
    rng = random.Random(4)

    def make_text(is_toxic):
        return " ".join(
            random_words(rng, 60)
            + [f"zork{rng.choice('abcdefghij') * 3}" for _ in range(3 * is_toxic)]
        )

    documents = [
        (doc_id, make_text(doc_id % 7 == 0)) for doc_id in range(300)
    ] + EDGE_CASE_DOCUMENTS

    def collect_scores(flip_held_out):
        labels = [
            (doc_id, int((doc_id % 7 == 0) != (flip_held_out and fold(doc_id) == 0)))
            for doc_id in range(200)
        ]
        labels += [(None, 1), (9001, 0), (9002, None), *labels[:5]]
        data_dir = write_tables(
            tmp_path_factory.mktemp("toxic"), documents=documents, labels=labels
        )
        return score_toxicity(spark, data_dir).collect()

    rows = collect_scores(False)
    assert len(rows) == len(documents) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.predicted} == set(range(0, 300, 7))
    assert [row[2] for row in sort_rows(collect_scores(True))] == pytest.approx(
        [row[2] for row in sort_rows(rows)], abs=1e-6
    )


def test_weak_supervision_detects_toxicity_without_manual_labels(spark):
    rng = random.Random(5)
    toxic_phrases = [
        "You are a stupid loser.",
        "Shut up, “idiot”, worthless moron!",
        "I hate you, disgusting scum.",
    ]
    texts = [
        (
            " ".join(random_words(rng, 40))
            + " "
            + (rng.choice(toxic_phrases) if n < 30 else ""),
            n,
        )
        for n in range(200)
    ]
    docs = spark.createDataFrame(texts, "text string, doc_id int")
    flagged = fit_toxicity_model(docs).score(docs).filter("score >= 0.5")
    assert {row.doc_id for row in flagged.collect()} == set(range(30))


def reference_votes_and_features(voters, text):
    """Return the votes for a text and its feature values keyed by column index."""
    words = alphanumeric_words(text)
    lexicons = [lexicon.split() for lexicon in voters.lexicons.values()]
    lexicon_hits = [
        [word for word in words if any(fnmatchcase(word, entry) for entry in lexicon)]
        for lexicon in lexicons
    ]
    votes = [bool(hits) for hits in lexicon_hits] + [
        len(hits) >= max(2, len(words) / 200) for hits in lexicon_hits
    ]
    votes += [
        bool(re.search(pattern, text.lower())) for pattern in voters.patterns.values()
    ]
    densities = [min(100 * len(hits) / max(1, len(words)), 1) for hits in lexicon_hits]
    features = Counter(dict(enumerate([1, *votes, *densities], WORD_BUCKETS)))
    for word, n in Counter(words).items():
        features[xxhash.xxh3_64_intdigest(word.encode()) % WORD_BUCKETS] += math.sqrt(
            n / len(words)
        )
    return votes, features


def reference_posterior(model, votes):
    joint = list(model.prior)
    for label in (0, 1):
        for voter, (vote, parent) in enumerate(zip(votes, model.parents)):
            probability = model.firing[label, voter, int(votes[parent])]
            joint[label] *= probability if vote else 1 - probability
    return joint[1] / sum(joint)


def test_votes_posteriors_and_scores_match_reference_and_weights_minimize_loss(spark):
    rng = random.Random(26)
    toxic_phrases = [
        "You are a stupid loser.",
        "Shut up, IDIOTS!",
        "I hate you, filthy scum.",
        "foolish trash",
        "sh1t",
        "damn",
    ]
    text_parts = [
        random_words(rng, rng.choice([9, 500]))
        + rng.choices(toxic_phrases, k=max(0, n % 9 - 4))
        for n in range(90)
    ]
    texts = [*map(" ".join, text_parts), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = fit_toxicity_model(docs)
    gradient = model.weights.copy()
    gradient[WORD_BUCKETS:][: 1 + len(model.voters.names)] -= [
        -3,
        *[1.5] * len(model.voters.names),
    ]
    for _, text, score in model.score(docs).collect():
        votes, features = reference_votes_and_features(model.voters, text)
        posterior = reference_posterior(model.label_model, votes)
        assert model.voters.read(pa.array([text])).votes.tolist() == [votes]
        assert model.label_model.posterior(np.array([votes])) == pytest.approx(
            [posterior]
        )
        margin = sum(
            model.weights[column] * value for column, value in features.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-6)
        for column, value in features.items():
            gradient[column] += value * (score - posterior)
    assert np.abs(gradient).max() < 0.01


def test_rare_vote_patterns_are_fully_sampled_within_budgets():
    n_docs = np.array([10**9, 10**6, 40, 3])
    rates = sampling_rates(n_docs, 100 * n_docs, 1_000, 10**9)
    assert (
        rates @ n_docs == pytest.approx(1_000)
        and rates[2:].tolist() == [1, 1]
        and rates[1] * n_docs[1] > 125
    )
    assert sampling_rates(
        n_docs, 100 * n_docs, 1_000, 50_000
    ) @ n_docs == pytest.approx(500)


def test_classifier_handles_extreme_class_imbalance(spark):
    rng = random.Random(27)
    texts = [
        " ".join(
            random_words(rng, 12, 300) + ["stupid", "loser", "zork"] * (n % 1_000 == 0)
        )
        for n in range(30_000)
    ]
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))
    model = fit_toxicity_model(docs, max_examples=200)
    scores = model.score(docs).toArrow().sort_by("doc_id")["score"].to_numpy()
    assert scores[::1_000].min() > 0.8 and np.count_nonzero(scores > 0.01) == 30
    # Sample weights restore the corpus's toxicity base rate, and the model learns a word that no voter covers.
    assert scores.mean() == pytest.approx(0.001, rel=0.25)
    assert model.weights[xxhash.xxh3_64_intdigest(b"zork") % WORD_BUCKETS] > 0.2


def test_keeps_thousands_of_stems_and_prefers_longest_on_ties(spark):
    rng = random.Random(28)
    insults = [
        "".join(rng.choices("bcdfghjklmnpqrstvxzäöüß0123456789", k=8))
        for _ in range(3_000)
    ]
    insults = list({word[:3]: word for word in insults}.values())
    texts = [f"{word} {word} w{n}" for word in insults for n in range(3)] + [
        f"w{n} w{n}" for n in range(500)
    ]
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"doc_id < {3 * len(insults)} AS toxic")
    )
    assert (
        model.voters.lexicons["sure_stems"].split() == sorted(insults)
        and len(insults) > 2_500
    )
    assert model.score(docs).filter("score >= 0.5").count() == 3 * len(insults)


def test_mutual_information_ties_select_first_voter_as_parent():
    votes = np.array([[False] * 4, [True] * 4])
    assert fit_label_model(
        votes, np.array([90, 10]), np.zeros((2, 2))
    ).parents.tolist() == [0, 0, 0, 0]
