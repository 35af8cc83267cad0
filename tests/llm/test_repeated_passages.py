"""Test the two-stage suffix sort against `sorted`, and passage removal against a brute-force set of all windows."""

import hashlib
import os
import random
import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.jobs import cut_repeated_passages, read_table
from tagloom.llm.passage_pieces import split_into_pieces, piece_dtype
from tagloom.llm.repeated_passages import _TaskFunctions, remove_repeated_passages
from tagloom.llm.two_stage_sort import (
    common_prefix_lengths,
    is_smaller_than_successor,
    sort_suffixes,
)
from tagloom.llm.words import utf8_bytes
from tests.helpers import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    random_words,
    read_rows,
    write_tables,
)


def expected_rows(documents, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) row for each document."""
    seen = set()
    for doc_id, rows in groupby(
        sorted(documents, key=lambda row: (row[0] is None, row[0] or 0)),
        lambda row: row[0],
    ):
        texts = [(row[1] or "").encode() for row in rows]
        for text in texts:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - window + 1):
                if text[start : start + window] in seen:
                    duplicate_mask[start : start + window] = b"x" * window
            kept_bytes = bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            )
            yield doc_id, len(text), [
                match.span() for match in re.finditer(b"x+", duplicate_mask)
            ], kept_bytes
        seen.update(
            text[start : start + window]
            for text in texts
            for start in range(len(text) - window + 1)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x01", b"a", b"\xff", b"ab" * 6]), min_size=1).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    joined = b"\0".join([*strings, b""])
    text = np.frombuffer(joined, np.uint8)
    suffixes = [joined[pos:].split(b"\0")[0] for pos in range(len(joined))]
    assert is_smaller_than_successor(text)[:-1].tolist() == [
        suffix < successor for suffix, successor in pairwise(suffixes)
    ]
    suffix_array = sort_suffixes(text)
    assert suffix_array.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    assert common_prefix_lengths(text, suffix_array).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("abé", max_size=90), min_size=1),
    st.sampled_from([1, 2, 7, 20, 50]),
)
def test_each_window_is_in_one_piece_and_equal_windows_share_anchor(texts, window):
    data, offsets = utf8_bytes(pa.array(texts, pa.string()))
    pieces = zip(*split_into_pieces(data, offsets, window))
    assignments = [
        (start + n, anchor) for start, size, anchor in pieces for n in range(size)
    ]
    assert [pos for pos, _ in assignments] == [
        pos
        for start, end in pairwise(offsets)
        for pos in range(start, end - window + 1)
    ]
    window_anchors = {
        (data[pos : pos + window].tobytes(), anchor) for pos, anchor in assignments
    }
    assert len(window_anchors) == len(dict(window_anchors))


def test_job_matches_brute_force(spark, tmp_path, tiny_dir):
    line = "".join(map(chr, range(48, 98)))
    texts = [
        line,
        f"<{line}>",
        line[:49],
        line[1:] + "#",
        line * 2,
        f"{line} {line}",
        line[:25],
        line[25:],
    ]
    texts += ["é" * 26, "é" * 26 + "è"]
    documents = [
        *enumerate(texts, 5_000),
        (-7, line[10:] + "before all others"),
        (5_000, line),
        (None, line),
    ]
    documents += [
        *EDGE_CASE_DOCUMENTS,
        (9_008, "and again " * 9),
        *read_rows(tiny_dir, "documents"),
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_rows(documents, 50)
    ]
    actual = cut_repeated_passages(spark, write_tables(tmp_path, documents=documents))
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 900, "shard_bytes": 200, "max_anchor_uses": 6}]
)
def test_output_is_independent_of_block_shard_and_skew_settings(spark, tmp_path, sizes):
    rng = random.Random(20)
    texts = [
        "".join(rng.choices("ab\0é", [9, 5, 1, 1], k=rng.randrange(120)))
        for _ in range(120)
    ]
    documents = [(rng.randrange(90), text) for text in texts]
    docs = read_table(
        spark, write_tables(tmp_path, documents=documents + documents[:3]), "documents"
    )
    rows = remove_repeated_passages(docs, window=13, **sizes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected_rows(documents + documents[:3], 13))


def test_duplicates_are_shuffled_once_and_hot_anchors_are_balanced_across_shards():
    rng = random.Random(21)
    tasks = _TaskFunctions(
        window=50, n_blocks=16, shard_bytes=2**17, max_anchor_uses=100
    )
    boilerplate = "a line that every page has too"
    duplicate_text = " ".join(random_words(rng, 100))

    def count_pieces_per_shard(texts):
        block = pa.table(
            {"doc_id": range(len(texts)), "text": texts, "route": [0] * len(texts)}
        )
        reports = tasks.report_anchors(block)
        shared_anchors = pa.concat_tables(
            tasks.find_shared(reports[i : i + 1]) for i in range(len(reports))
        )
        payloads = tasks.send_pieces(block, shared_anchors)["records"].to_pylist()
        return [len(payload) // piece_dtype(50).itemsize for payload in payloads]

    assert sum(count_pieces_per_shard([duplicate_text] * 1_000)) < len(duplicate_text)
    shard_sizes = count_pieces_per_shard(
        [
            " ".join([*random_words(rng, 9), boilerplate, *random_words(rng, 9)])
            for _ in range(1_000)
        ]
    )
    assert max(shard_sizes) < 1.3 * np.mean(shard_sizes) and len(shard_sizes) == 16


def test_texts_are_shuffled_once(spark, tiny_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    result.collect()
    plan = physical_plan(result).split("== Initial Plan ==")[0]
    # One shuffle for the texts, plus a two-shuffle round trip each for anchors and pieces.
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") == 5
