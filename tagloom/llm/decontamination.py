"""Detect benchmark contamination in a training corpus with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every benchmark suffix is
binary-searched in every shard, so shards are sized to match the benchmark, which keeps searching no more expensive
than indexing. The benchmark is broadcast, and words are compared exactly rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tokens import group_by_document
from tagloom.llm.joins import broadcast_model, search_in_blocks
from tagloom.llm.sorting import runs, stable_argsort
from tagloom.llm.suffix_array import SuffixArray
from tagloom.llm.suffix_automaton import SuffixAutomaton
from tagloom.llm.words import (
    ALPHANUMERIC,
    concatenated_ranges,
    map_shards,
    lookup_positions,
    iter_slices,
    split_words,
    struct_array,
    text_column,
)
from tagloom.plans.joins import temp_column_name

WINDOW_WORDS = 10
MIN_SHARD_BYTES = 2 * 2**20
# Benchmarks above this size are split into blocks, with one pass over the corpus per block.
BLOCK_BYTES = 20 * 2**20

_SUFFIXES_PER_STEP = 2**16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `matches` (exact matches with `benchmark` items) and `n_hit` (number of words they cover).

    Words are runs of letters and digits, with A-Z lower-cased. A match spans at least `window` words, or the whole
    item if it is shorter, and extends as far as possible. Each match has its `start` in the document, `length`,
    `item_id` and `item_start`. Lengths and zero-based offsets are in words. Matches contained in a longer match of
    the same item are omitted. If a passage repeats within an item, `item_start` refers to its first occurrence.

    Null and empty texts on either side have no words and never match. Duplicate documents get identical results,
    duplicate items count once, and items with a null id match normally. A text is never split across tasks, however
    long it is. An empty benchmark produces no matches, and an empty corpus produces an empty result.
    """
    temp_col = temp_column_name()
    matches = F.sort_array(F.col(temp_col)["matches"])
    columns = {
        "n_words": F.col(temp_col)["n_words"],
        "matches": matches,
        "n_hit": _count_covered_words(matches),
    }
    return (
        _search(docs, benchmark, temp_col, window, shard_bytes, block_bytes)
        .withColumns(columns)
        .drop(temp_col)
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents in which `find_contamination` finds no match, with their columns unchanged."""
    temp_col = temp_column_name()
    with_matches = _search(docs, benchmark, temp_col, window, shard_bytes, block_bytes)
    return with_matches.filter(F.size(F.col(temp_col)["matches"]) == 0).drop(temp_col)


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    out_col: str,
    window: int,
    shard_bytes: int | None,
    block_bytes: int,
) -> DataFrame:
    items = (
        benchmark.select("item_id", text_column().alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<start: bigint, length: bigint, item_id: {id_type}, item_start: bigint>>"

    def search(block: pa.Table) -> Column:
        suffixes = broadcast_model(docs.sparkSession, _BenchmarkSuffixes(block, window))
        size = shard_bytes or max(MIN_SHARD_BYTES, block["text"].nbytes)
        return map_shards(
            lambda texts: suffixes.value.search(texts),
            f"n_words bigint, matches {matches_type}",
            size,
        )

    item_bytes = F.octet_length("text") + 16
    docs, last = search_in_blocks(
        docs,
        items,
        item_bytes,
        block_bytes,
        lambda block: search(block)["matches"],
        out_col,
    )
    result = search(last)
    prior_matches = F.coalesce(F.col(out_col), F.array().cast(matches_type))
    return docs.withColumn(
        out_col, result.withField("matches", F.concat(prior_matches, result["matches"]))
    )


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        n_new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["n"] + n_new_words).alias("n"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        sorted_matches, F.struct(zero.alias("n"), zero.alias("end")), merge_match
    )["n"]


class _BenchmarkSuffixes:
    """The suffixes of a block of benchmark items that meet the minimum match length."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].combine_chunks()
        self.words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        min_lengths = np.minimum(self.words.counts, window)
        n_suffixes = np.where(min_lengths > 0, self.words.counts - min_lengths + 1, 0)
        self.items = np.repeat(np.arange(len(self.ids), dtype=np.int32), n_suffixes)
        self.starts = concatenated_ranges(self.words.bounds[:-1], n_suffixes).astype(
            np.int32
        )
        self.needed = min_lengths
        first, second = (
            self.words.codes.take(self.starts + offset, mode="clip").astype(np.int64)
            for offset in (0, 1)
        )
        self._by_first_words = stable_argsort(
            first * len(self.words.vocabulary) + second
        ).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and matches for each text in a shard."""
        corpus, n_words = self._encode(texts)
        doc_starts = np.cumsum(n_words + 1) - n_words - 1
        matches = np.hstack(list(self._longest_matches(SuffixArray(corpus))))
        offsets, lengths, suffixes = matches.take(stable_argsort(matches[0]), axis=1)
        doc_indices = np.searchsorted(doc_starts, offsets, "right") - 1
        items = self.items[suffixes]
        match_structs = struct_array(
            start=offsets - doc_starts[doc_indices],
            length=lengths,
            item_id=self.ids.take(items),
            item_start=self.starts[suffixes] - self.words.bounds[items],
        )
        return struct_array(
            n_words=n_words,
            matches=group_by_document(match_structs, doc_indices, len(texts)),
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts encoded as benchmark word ids, and the word count of each text.

        Each out-of-vocabulary word and each end of text gets a unique sentinel, so no match can cross it.
        """
        chunks = [
            split_words(texts[text_slice], ALPHANUMERIC)
            for text_slice in iter_slices(texts)
        ]
        word_ids = lookup_positions(
            pa.concat_arrays([chunk.vocabulary for chunk in chunks]),
            self.words.vocabulary,
        )
        ids_by_chunk = np.split(
            word_ids, np.cumsum([len(chunk.vocabulary) for chunk in chunks])
        )
        terminated = [
            np.insert(ids[chunk.codes], chunk.bounds[1:], -1)
            for ids, chunk in zip(ids_by_chunk, chunks)
        ]
        corpus = np.concatenate(terminated)
        sentinel_offsets = np.flatnonzero(corpus < 0)
        corpus[sentinel_offsets] = len(self.words.vocabulary) + np.arange(
            len(sentinel_offsets)
        )
        return corpus, np.concatenate([chunk.counts for chunk in chunks])

    def _occurring(self, index: SuffixArray) -> np.ndarray:
        """Find the benchmark suffixes whose first window occurs in the shard.

        Returns three rows, sorted by the first: suffix index, and the low and high bounds of its suffix array range.
        """
        hits = [np.empty((3, 0), np.int64)]
        for start in range(0, len(self.starts), _SUFFIXES_PER_STEP):
            suffixes = self._by_first_words[start : start + _SUFFIXES_PER_STEP]
            low, high = index.ranges(
                self.words.codes,
                self.starts[suffixes],
                self.needed[self.items[suffixes]],
            )
            hits.append(np.stack([suffixes, low, high]).compress(low < high, axis=1))
        hits = np.hstack(hits)
        return hits[:, np.argsort(hits[0])]

    def _longest_matches(self, index: SuffixArray) -> Iterator[np.ndarray]:
        """Yield each item's maximal matches as three rows: shard offset, length and benchmark suffix index."""
        hits = self._occurring(index)
        for suffixes, low, high in np.hsplit(
            hits, np.flatnonzero(np.diff(self.items[hits[0]])) + 1
        ):
            # Identical windows share a range. Deduplicate the ranges to avoid quadratic work on repetitive texts.
            low, distinct = np.unique(low, return_index=True)
            offsets = index.starts.take(concatenated_ranges(low, high[distinct] - low))
            if len(distinct) < len(suffixes):
                yield self._matches_with_repeats(index, np.sort(offsets), suffixes[0])
                continue
            order = stable_argsort(offsets)
            steps = np.arange(len(offsets))
            offsets = offsets.take(order)
            suffixes = np.repeat(suffixes[distinct], high[distinct] - low).take(order)
            # A match is a run of windows that are consecutive in both the shard and the item.
            run_starts, n_windows = runs(offsets - steps, suffixes - steps)
            lengths = n_windows + self.needed[self.items[suffixes[run_starts]]] - 1
            yield np.stack([offsets[run_starts], lengths, suffixes[run_starts]])

    def _matches_with_repeats(
        self, index: SuffixArray, offsets: np.ndarray, suffix: int
    ) -> np.ndarray:
        """Return the matches at the sorted `offsets` for the item containing `suffix`.

        Handles items with repeated windows, where one window can have several continuations.
        """
        begin, end = self.words.bounds[self.items[suffix] :][:2]
        automaton = SuffixAutomaton(self.words.codes[begin:end].tolist())
        window = self.needed[self.items[suffix]]
        first_suffix = suffix - (self.starts[suffix] - begin)
        run_starts, n_windows = runs(offsets - np.arange(len(offsets)))
        # Memoize, since many documents contain the same passage.
        find_matches = cache(lambda passage: list(automaton.maximal_matches(passage)))
        matches = [
            (offset + start, length, item_start)
            for offset, n_words in zip(
                offsets[run_starts].tolist(), (n_windows + window - 1).tolist()
            )
            for start, length, item_start in find_matches(
                tuple(index.symbols[offset : offset + n_words].tolist())
            )
        ]
        return (np.array(matches) + [0, 0, first_suffix]).T
