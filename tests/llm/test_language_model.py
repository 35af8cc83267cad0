"""Tests of the language model against exact counts, probability invariants and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import language_model, rare_words
from tagloom.llm.jobs import read_table, score_with_language_model
from tagloom.llm.language_model import (
    FEATURES,
    MAX_WEIGHT_BITS,
    choose_model_capacity,
    fit_language_model,
)
from tagloom.llm.maxent import WEIGHT_UNIT, FactoredSoftmax, hash_histories
from tagloom.llm.weight_updates import (
    CELLS_SCHEMA,
    PART_WEIGHTS,
    learn_weights,
    nonzero_cell_batches,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    fold,
    sort_rows,
    random_words,
    read_rows,
    spaced_words,
    write_tables,
)


def expected_unigram_rows(documents, train_docs):
    counts = Counter(
        token for _, text, *_ in train_docs for token in [*spaced_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in documents:
        freqs = [counts[token] for token in [*spaced_words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((n + 0.5) / total) for n in freqs
        )


def assert_unigram_columns(rows, expected):
    actual = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    expected = sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def reference_softmax_path(softmax, symbol, history):
    """Yield (softmax node, target outcome, weight indices per outcome) for each level of the symbol's path."""
    for cell in (int(path[symbol]) for path in softmax.paths if path[symbol] >= 0):
        node, outcome = divmod(cell, softmax.n_classes)
        rows = softmax.rows_of(history, np.array([node])).tolist()
        yield node, outcome, [
            [row * softmax.n_classes + col for row in rows]
            for col in range(softmax.n_classes)
        ]


def reference_probability(softmax, symbol, history, weights):
    probability = 1
    for node, outcome, cells in reference_softmax_path(softmax, symbol, history):
        factors = [
            math.exp(sum(int(weights[cell]) * float(WEIGHT_UNIT) for cell in indices))
            for indices in cells
        ]
        masses = [
            unigram * factor
            for unigram, factor in zip(softmax.unigrams[node].tolist(), factors)
        ]
        probability *= masses[outcome] / sum(masses)
    return probability


def test_gradient_and_curvature_match_finite_differences_of_sampled_softmax():
    rng = np.random.default_rng(16)
    softmax = FactoredSoftmax(1 / np.arange(1, 41), 4, 2**16)
    symbols = rng.integers(0, 40, 12)
    seeds = rng.integers(0, 2**63, 12, np.uint64)
    histories = hash_histories(symbols, np.arange(12), FEATURES)
    weights = rng.integers(-20, 20, 2**16, np.int8)
    candidate_sets = [
        [
            cells[candidate]
            for candidate in [
                outcome,
                *softmax.draw_rivals(np.array([node]), seeds[i : i + 1])[:, 0],
            ]
        ]
        for i, symbol in enumerate(symbols)
        for node, outcome, cells in reference_softmax_path(
            softmax, symbol, histories[:, i]
        )
    ]

    def log_likelihood(perturbed_cell, delta):
        total = 0
        for candidates in candidate_sets:
            logits = [
                sum(
                    int(weights[c]) * float(WEIGHT_UNIT) + delta * (c == perturbed_cell)
                    for c in indices
                )
                for indices in candidates
            ]
            total += logits[0] - math.log(sum(map(math.exp, logits)))
        return total

    sums = np.zeros((2**16, 2), np.float32)
    expected = np.zeros((2**16, 2))
    softmax.add_gradient(sums, symbols, histories, seeds, weights)
    for cell in np.unique(candidate_sets):
        ll_minus, ll_base, ll_plus = (
            log_likelihood(cell, delta) for delta in (-1e-3, 0, 1e-3)
        )
        expected[cell] = (ll_plus - ll_minus) / 2e-3, (
            2 * ll_base - ll_plus - ll_minus
        ) / 1e-6
    assert np.abs(expected).max() > 0.5 and np.abs(sums - expected).max() < 1e-5


def test_distributed_updates_match_dense_newton_steps_and_send_only_nonzero_cells(
    spark,
):
    rng = np.random.default_rng(17)
    n_weights = 2 * PART_WEIGHTS + 100
    cells = rng.choice(n_weights, 300, replace=False)
    sums = np.zeros((3, 2, n_weights, 2), np.float32)
    sums[:, :, cells] = (
        rng.integers(0, 17, (3, 2, 300, 2))
        / [2, 16]
        * (rng.random((3, 2, 300, 1)) < 0.5)
    )

    def get_step_sums(step, _):
        updates = pa.Table.from_batches(
            [
                batch
                for task_sums in sums[step]
                for batch in nonzero_cell_batches(task_sums)
            ]
        )
        assert (
            sum(len(pairs.as_py()) for pairs in updates["pairs"])
            == 4 * sums[step].any(axis=2).sum()
        )
        return spark.createDataFrame(updates, CELLS_SCHEMA)

    expected = np.zeros(n_weights)
    precision = np.full(n_weights, 2.0)
    for gradient, curvature in sums.sum(axis=1).transpose(0, 2, 1):
        expected += np.minimum(gradient / (precision + 4 * curvature), 1)
        precision += curvature
    weights = learn_weights(
        spark, n_weights, get_step_sums, n_steps=3, n_features=4, prior_precision=2.0
    )
    assert np.abs(weights - expected / WEIGHT_UNIT).max() < 0.501


def test_scores_match_reference_softmax_product_including_rare_words(spark):
    rng = random.Random(18)
    texts = [
        " ".join(random_words(rng, 6, 200) + random_words(rng, 6, 5))
        for _ in range(120)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    sizes = {"broadcast_tokens": 20, "rare_classes": 3, "shard_tokens": 100}
    model = fit_language_model(docs, n_classes=4, n_updates=2, weight_bits=14, **sizes)
    tree = model.tree.value
    shards = {row.route: row for row in model.shards.collect()}
    assert len(shards) > 3 and len(tree.symbols) <= 20 + 3

    def probability_in_class(code, word_hash, history):
        shard = shards[code % model.vocabulary.n_shards]
        softmax, symbols = model.rare_words.tree(np.array(shard.counts))
        symbol = symbols[
            np.frombuffer(shard.tokens, np.uint64).tolist().index(word_hash)
        ]
        shard_prior = shard.mass / sum(
            other.mass
            for other in shards.values()
            if other.route % 3 == shard.route % 3
        )
        return shard_prior * reference_probability(
            softmax, symbol, history, np.frombuffer(shard.weights, np.int8)
        )

    for row in model.score(docs.limit(10)).collect():
        (codes, _), rare_hashes = model.vocabulary.encode(pa.array([texts[row.doc_id]]))
        expected = (1 - 0.5 / model.vocabulary.smoothed_total) ** len(codes)
        rare_hashes = iter(rare_hashes.tolist())
        histories = hash_histories(codes, np.arange(len(codes)), FEATURES).T
        for code, symbol, history in zip(
            codes.tolist(), tree.symbols_of(codes), histories
        ):
            expected *= reference_probability(
                tree.softmax, symbol, history, model.weights.value
            )
            expected *= (
                probability_in_class(code, next(rare_hashes), history)
                if code >= 2**31
                else 1
            )
        assert (
            row.score == pytest.approx(math.log10(expected), abs=1e-4)
            and abs(row.score - row.base_score) > 0.1
        )


def test_model_is_independent_of_tasks_per_batch(spark, monkeypatch):
    rng = random.Random(19)
    docs = spark.createDataFrame(
        [(n, " ".join(random_words(rng, 30, 40))) for n in range(100)],
        "doc_id int, text string",
    )
    single_task_weights = fit_language_model(docs, n_updates=1).weights.value
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 500)
    multi_task_weights = fit_language_model(docs, n_updates=1).weights.value
    assert (
        np.abs(single_task_weights).max() > 5
        and np.abs(single_task_weights - multi_task_weights).max() <= 1
    )


def test_probabilities_sum_to_one_for_any_history():
    frequencies = 1 / np.arange(1, 201)
    softmax = FactoredSoftmax(frequencies, 12, 2**10)
    weights = np.random.default_rng(12).integers(-40, 40, softmax.n_weights, np.int8)
    for history in ([], [7], [3, 199, 0]):
        texts = np.array([[*history, symbol] for symbol in range(200)])
        histories = hash_histories(
            texts.reshape(-1), np.tile(np.arange(texts.shape[1]), 200), FEATURES
        )
        lifts = softmax.log10_lifts(texts.reshape(-1), histories, weights)
        assert 10 ** lifts.reshape(texts.shape)[
            :, -1
        ] @ frequencies / frequencies.sum() == pytest.approx(1, abs=1e-5)


def test_counts_and_unigram_scores_match_brute_force(spark, tmp_path, tiny_dir):
    documents = [*EDGE_CASE_DOCUMENTS, *read_rows(tiny_dir, "documents")]
    train_docs = [
        document for document in documents if fold(document[0]) not in (1, None)
    ]
    rows = score_with_language_model(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert_unigram_columns(rows, expected_unigram_rows(documents, train_docs))
    assert {row.train_tokens for row in rows} == {
        sum(len(spaced_words(text)) + 1 for _, text, *_ in train_docs)
    }
    assert all(
        row.held_out == (fold(row.doc_id) == 1) and -math.inf < row.score < 0
        for row in rows
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, small_dir):
    held_out = score_with_language_model(spark, small_dir).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_learns_word_order_and_skip_grams_and_joins_rare_word_counts(spark, tmp_path):
    rng = random.Random(13)
    pairs = [("if", "then"), ("either", "or")]
    texts = [
        " ".join(
            f"{a} {random_words(rng, 1)[0]} {b}" for a, b in rng.choices(pairs, k=20)
        )
        for _ in range(200)
    ]
    docs = read_table(
        spark, write_tables(tmp_path, documents=list(enumerate(texts))), "documents"
    )
    eval_docs = list(
        enumerate(
            [
                "if w1 then either new or",
                "if w1 or either new then",
                "then w1 if or new either",
            ]
        )
    )
    model = fit_language_model(docs, broadcast_tokens=10, weight_bits=14)
    rows = sorted(
        model.score(
            spark.createDataFrame(
                [*eval_docs, (3, texts[0])], "doc_id int, text string"
            )
        ).collect()
    )
    assert_unigram_columns(
        rows, expected_unigram_rows([*eval_docs, (3, texts[0])], list(enumerate(texts)))
    )
    assert (
        rows[0].score > rows[1].score + 1
        and rows[0].score > rows[0].base_score > rows[2].score
    )


@pytest.mark.parametrize("sizes", [{}, {"broadcast_tokens": 10}])
def test_learns_rare_word_bigrams_in_large_vocabulary(spark, sizes):
    rng = random.Random(14)
    common = [f"w{n}" for n in range(9_000)]
    texts = [" ".join(rng.sample(common, len(common))) for _ in range(21)] + [
        "salt pepper",
        "bread butter",
    ] * 20
    model = fit_language_model(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
        **sizes,
    )
    eval_docs = list(
        enumerate(["salt pepper", "salt butter", "bread butter", "bread pepper"])
    )
    rows = sorted(
        model.score(
            spark.createDataFrame(eval_docs, "doc_id int, text string")
        ).collect()
    )
    assert rows[0].score > rows[1].score + 0.5 and rows[2].score > rows[3].score + 0.5


def test_probabilities_sum_to_one_over_broadcast_sharded_and_unseen_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(rare_words, "SCORED_TOKENS", 20)
    rng = random.Random(15)
    texts = [
        " ".join(random_words(rng, 5, 300) + random_words(rng, 5, 5))
        for _ in range(200)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    # No feature uses the previous word, so the end token is as likely after any first word as in an empty text.
    model = fit_language_model(
        docs, features=((2,), (3,)), n_updates=2, broadcast_tokens=10, shard_tokens=300
    )
    eval_docs = list(enumerate(["", "unseen", *set(" ".join(texts).split())]))
    eos, *rows = sorted(
        model.score(
            spark.createDataFrame(eval_docs, "doc_id int, text string")
        ).collect()
    )
    assert (
        model.vocabulary.n_shards > 1
        and np.std([row.score - row.base_score for row in rows]) > 0.01
    )
    assert 10**eos.score + sum(
        10 ** (row.score - eos.score) for row in rows
    ) == pytest.approx(1, abs=1e-5)


def test_weight_and_update_counts_scale_with_corpus_size(spark, small_dir):
    model = fit_language_model(read_table(spark, small_dir, "documents"), n_updates=1)
    assert len(model.weights.value) >= 16 * model.vocabulary.n_tokens > 2**20
    assert [choose_model_capacity(n) for n in (0, 10**5, 10**9)] == [
        (20, 6),
        (21, 6),
        (MAX_WEIGHT_BITS, 10),
    ]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id int, text string")
    row = fit_language_model(docs.limit(0), n_updates=1).score(docs).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0))
