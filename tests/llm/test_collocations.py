"""Tests for the FM-index and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.collocations import (
    association_score,
    top_collocations,
    find_collocations,
)
from tagloom.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from tagloom.llm.jobs import mine_collocations, read_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_rows, spaced_words, write_tables


def expected_rows(documents, min_count=100, top_n=2_000):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in documents:
        for words in map(spaced_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            ngrams = (
                tuple(words[start : start + size])
                for size in range(1, 6)
                for start in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        n_tokens, rows = (
            sum(count for ngram, count in freq.items() if len(ngram) == 1),
            [],
        )
        candidates = {
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        subphrases = (
            (ngram[i:j], ngram)
            for ngram in candidates
            for j in range(len(ngram) + 1)
            for i in range(j)
        )
        for ngram in candidates - {
            sub
            for sub, parent in subphrases
            if sub != parent and freq[parent] >= freq[sub]
        }:
            score, k = min(
                (
                    1000
                    * freq[ngram]
                    * n_tokens
                    // (freq[ngram[:k]] * freq[ngram[k:]]),
                    k,
                )
                for k in range(1, len(ngram))
            )
            rows.append(
                (
                    " ".join(ngram),
                    freq[ngram],
                    freq[ngram[:k]],
                    freq[ngram[k:]],
                    n_tokens,
                    score,
                )
            )
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top_n], 1))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([1, 2, 5]), min_size=1, max_size=12)))
def test_index_lists_all_phrases_with_counts_and_sole_neighbours(segments):
    sequence = [word for segment in segments for word in [*segment, 0]]
    contexts = defaultdict(list)
    for size in range(1, 6):
        for start in range(len(sequence) - size):
            if all(ngram := sequence[start : start + size]):
                contexts[tuple(ngram)].append(
                    (sequence[start - 1], sequence[start + size])
                )
    sole_neighbours = {
        ngram: [words[0] * (len(set(words)) == 1) for words in zip(*pairs)]
        for ngram, pairs in contexts.items()
    }
    expected = [
        (ngram, len(pairs), *sole_neighbours[ngram])
        for ngram, pairs in contexts.items()
    ]

    index = BidirectionalIndex(np.array(sequence, np.int32))
    actual = []
    for phrases in index.phrases(5):
        neighbours = [index.sole_neighbours(phrases, side) for side in (LEFT, RIGHT)]
        actual += zip(zip(*phrases.words), phrases.counts, *neighbours)
        for start, ngram in zip(index.locate(phrases), zip(*phrases.words)):
            assert tuple(sequence[start : start + len(ngram)]) == ngram
    assert sorted(actual) == sorted(expected)


def test_mine_collocations_matches_brute_force(spark, tmp_path, tiny_dir):
    texts = [
        "One two three four five six seven",
        "salt\tAND  pepper; Über alles\x0bnew line",
    ]
    texts += ["ha " * 5, "so\xa0far so good"]
    documents = [
        (n, text, lang) for n in range(50) for text in texts for lang in (None, "und")
    ]
    documents += [(7, "just too rare", "en")] * 99 + [
        *EDGE_CASE_DOCUMENTS,
        *read_rows(tiny_dir, "documents"),
    ]
    rows = sorted(
        mine_collocations(spark, write_tables(tmp_path, documents=documents)).collect()
    )
    assert rows == sorted(expected_rows(documents))
    assert {"salt and pepper", "two three four five six"} <= {
        row.phrase for row in rows
    } - {"salt and"}


@pytest.mark.parametrize("shard_bytes", [300, 2**20])
def test_phrases_and_tie_breaking_are_independent_of_shard_size(
    spark, tmp_path, shard_bytes
):
    rng = random.Random(22)
    fragments = [
        "a",
        "b",
        "c d",
        "e f g",
        "\uffff",
        "😀",
        "Z",
        ",",
        *map(str, range(30)),
    ]
    weights = [20] * 8 + [1] * 30
    documents = [
        (
            n,
            " ".join(rng.choices(fragments, weights, k=rng.randrange(40))),
            rng.choice("xy"),
        )
        for n in range(150)
    ]
    docs_df = read_table(
        spark, write_tables(tmp_path, documents=documents), "documents"
    )
    top_df = top_collocations(
        find_collocations(docs_df, min_count=3, shard_bytes=shard_bytes), 60
    )
    rows = top_df.select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    ).collect()
    assert sorted(rows) == sorted(expected_rows(documents, 3, 60)) and len(rows) == 120


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**15 + 1, 10**16 - 1, 10**15 + 1, 10**16),
        (10**13, 3 * 10**15, 3 * 10**13, 10**15),
    ]
    rows += [(100, 10**15, 100, 101)]
    scores_df = spark.createDataFrame(
        rows, "a bigint, n bigint, l bigint, r bigint"
    ).select(association_score())
    assert [score for (score,) in scores_df.collect()] == [
        1000 * a * n // (left * right) for a, n, left, right in rows
    ]
