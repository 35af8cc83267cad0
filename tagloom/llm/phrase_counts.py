"""Counting the frequent phrases of a corpus with one FM-index per shard.

1. Shards learn by mail which of their words and pairs of neighbours are frequent in the whole corpus. A phrase is no
   more frequent than any pair in it, so all other pairs become boundaries, and no frequent phrase is lost.
2. Each shard builds a bidirectional FM-index over its word ids, and extends intervals to list every phrase. Most are
   rare, which a second tally shows at five bytes each.
3. For the others, the index gives the count and the word, if any, that always extends the phrase to the left or right.
   These are summed across shards by hash, and one of the shards that hold a frequent phrase is asked to spell it.

A larger corpus has more frequent pairs, so step 2 lists more phrases per word, but never more than a phrase has words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagloom.llm.blocks import Blocks
from tagloom.llm.bundles import as_records, encode_messages, decode_messages, unpacked
from tagloom.llm.fm_index import BOUNDARY, LEFT, RIGHT, BidirectionalIndex, Phrases
from tagloom.llm.sorting import HashIndex, runs, stable_argsort
from tagloom.llm.words import (
    byte_class_mask,
    hash_spans,
    hash_words,
    mix64,
    iter_slices,
    utf8_bytes,
    word_spans,
)

# No phrase crosses one of the first characters, and words consist of all but those, spaces and tabs.
PIECE_END = r"[.,;:!?\x0A-\x0D]"
WORD = r"[^.,;:!?\x0A-\x0D\x20\x09]"

# One place in a shard's bytes where a phrase stands.
_LOCATION_FIELDS = [("start", np.int32), ("n_words", np.uint8)]
_COUNT_DTYPE = np.dtype(
    [
        ("hash", np.uint64),
        *_LOCATION_FIELDS,
        ("n", np.int32),
        ("left", np.uint32),
        ("right", np.uint32),
    ]
)
_SUM_DTYPE = np.dtype([*_LOCATION_FIELDS, ("n", np.int64), ("is_bound", np.bool_)])
_TOKENIZE_SLICE_BYTES = 2**19


def count_phrases(
    texts: DataFrame, min_count: int, max_words: int, shard_bytes: int
) -> DataFrame:
    """Per `lang`, every `phrase` of up to `max_words` words whose count `a`, overlaps included, reaches `min_count`.

    `texts` has doc_id, text and a lang that is not null. The empty phrase counts all words. A phrase of several words
    `is_bound` if one and the same word always stands to its left, or always to its right. Words and phrases are told
    apart by 64-bit hashes, phrases also by their route, and the neighbours of one phrase by 31 bits.
    """
    shards = Blocks(texts, shard_bytes)
    steps = _TaskFunctions(min_count, max_words, shards.n_blocks)
    short = shards.answer(
        shards.visit(steps.tally_words_and_pairs), steps.keep_frequent
    )
    frequent = short.union(
        shards.answer(
            shards.revisit(short, steps.tally_longer_phrases), steps.keep_frequent
        )
    )
    sums = shards.answer(shards.revisit(frequent, steps.count), steps.add_up)
    return shards.revisit(
        sums, steps.spell, "lang string, phrase string, a bigint, is_bound boolean"
    )


class _ShardWords(NamedTuple):
    """The words of a shard: their first byte, a hash that includes their language, and whether their piece goes on."""

    starts: np.ndarray
    languages: np.ndarray
    hashes: np.ndarray
    has_next: np.ndarray

    def pair_hashes(self, firsts: np.ndarray) -> np.ndarray:
        return _phrase_hashes([self.hashes.take(firsts), self.hashes.take(firsts + 1)])


class _FrequentRunIndex:
    """The FM-index over the runs of a shard in which every word and every pair of neighbours is frequent."""

    def __init__(
        self, words: _ShardWords, is_frequent: Callable[[np.ndarray], np.ndarray]
    ):
        self.is_kept = is_frequent(words.hashes)
        is_linked = words.has_next & self.is_kept & np.roll(self.is_kept, -1)
        is_linked[is_linked] = is_frequent(words.pair_hashes(np.flatnonzero(is_linked)))
        members = np.flatnonzero(is_linked | np.roll(is_linked, 1))
        (codes, examples), run_ends = (
            _factorize_hashes(words.hashes.take(members)),
            np.flatnonzero(~is_linked[members]) + 1,
        )
        self._hash_of = np.insert(words.hashes[members[examples]], 0, BOUNDARY)
        self._tag_of = np.insert(self._hash_of[1:].astype(np.uint32) | 1, 0, BOUNDARY)
        self._starts = np.insert(words.starts.take(members), run_ends, 0)
        self._index = BidirectionalIndex(np.insert(codes + 1, run_ends, BOUNDARY))

    def phrases(
        self, min_words: int, max_words: int
    ) -> Iterator[tuple[Phrases, list[np.ndarray]]]:
        """Length by length, all phrases with the hashes of their words."""
        for phrases in islice(self._index.phrases(max_words), min_words - 1, None):
            yield phrases, list(map(self._hash_of.take, phrases.words))

    def counts(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """A second hash of each phrase, which picks its route, and its record."""
        hashes = list(map(self._hash_of.take, phrases.words))
        starts = self._starts.take(self._index.locate(phrases))
        left, right = (
            self._tag_of.take(self._index.sole_neighbours(phrases, side))
            for side in (LEFT, RIGHT)
        )
        fields = {
            "n": phrases.counts,
            "start": starts,
            "n_words": len(hashes),
            "left": left,
            "right": right,
        }
        return mix64(sum(hashes)), as_records(
            _COUNT_DTYPE, hash=_phrase_hashes(hashes), **fields
        )


@dataclass(frozen=True)
class _TaskFunctions:
    """The functions that run in tasks."""

    min_count: int
    max_words: int
    n_routes: int

    def tally_words_and_pairs(self, shard: pa.Table) -> pa.Table:
        words = _tokenize_shard(shard)
        hashes = np.append(
            words.hashes, words.pair_hashes(np.flatnonzero(words.has_next))
        )
        return self._tallies(shard, *np.unique(self._keys(hashes), return_counts=True))

    def tally_longer_phrases(self, shard: pa.Table, mail: pa.Table) -> pa.Table:
        words = _tokenize_shard(shard)
        longer = list(
            _FrequentRunIndex(words, self._sieve(mail)).phrases(3, self.max_words)
        )
        hashes = np.concatenate(
            [words.hashes[:0], *(_phrase_hashes(own) for _, own in longer)]
        )
        return self._tallies(
            shard,
            self._keys(hashes),
            np.concatenate([[], *(own.counts for own, _ in longer)]),
        )

    def keep_frequent(self, mail: pa.Table) -> pa.Table:
        """Tags that collide are counted together, which can only keep more."""
        senders, tallies = decode_messages(mail, self._tally_type)
        order = stable_argsort(tallies["tag"])
        firsts, sizes = runs(tallies["tag"][order])
        totals = np.add.reduceat(tallies["n"][order].astype(np.int64), firsts)
        frequent = order.compress(np.repeat(totals >= self.min_count, sizes))
        return encode_messages(mail, senders[frequent], tallies["tag"][frequent])

    def count(self, shard: pa.Table, mail: pa.Table) -> pa.Table:
        words = _tokenize_shard(shard)
        is_frequent = self._sieve(mail)
        indexed = _FrequentRunIndex(words, is_frequent)
        counted = [_count_by_hash(words.languages, words.starts, n_words=0)]
        counted.append(
            _count_by_hash(
                words.hashes[indexed.is_kept], words.starts[indexed.is_kept], n_words=1
            )
        )
        for phrases, word_hashes in indexed.phrases(2, self.max_words):
            counted.append(
                indexed.counts(
                    phrases.take(
                        np.flatnonzero(is_frequent(_phrase_hashes(word_hashes)))
                    )
                )
            )
        route_hashes, counts = map(np.concatenate, zip(*counted))
        return encode_messages(shard, route_hashes % np.uint64(self.n_routes), counts)

    def add_up(self, mail: pa.Table) -> pa.Table:
        senders, counts = decode_messages(mail, _COUNT_DTYPE)
        codes, examples = _factorize_hashes(counts["hash"].copy())
        totals = np.bincount(codes, counts["n"]).astype(np.int64)

        def is_sole(neighbours: np.ndarray) -> np.ndarray:
            return (
                np.bincount(
                    codes,
                    (neighbours != neighbours[examples][codes])
                    | (neighbours == BOUNDARY),
                )
                == 0
            )

        is_bound = is_sole(counts["left"]) | is_sole(counts["right"])
        places = counts.take(examples)
        sums = as_records(
            _SUM_DTYPE,
            start=places["start"],
            n_words=places["n_words"],
            n=totals,
            is_bound=is_bound,
        )
        return encode_messages(
            mail,
            senders[examples][totals >= self.min_count],
            sums[totals >= self.min_count],
        )

    def spell(self, shard: pa.Table, mail: pa.Table) -> pa.Table:
        (langs, texts), sums = _sorted_texts(shard), unpacked(
            mail["records"], _SUM_DTYPE
        )
        (data, offsets), word = utf8_bytes(texts), re.compile(f"{WORD}+".encode())
        rows = np.searchsorted(offsets, sums["start"], "right") - 1
        phrases = [
            b" ".join(
                match[0]
                for match in islice(word.finditer(data.data, start, text_end), n_words)
            )
            for (start, n_words), text_end in zip(
                sums[["start", "n_words"]].tolist(), offsets[rows + 1].tolist()
            )
        ]
        spelled = {"lang": langs.take(rows), "phrase": pa.array(phrases, pa.string())}
        return pa.table(
            spelled | {"a": sums["n"].copy(), "is_bound": sums["is_bound"].copy()}
        )

    @property
    def _tally_type(self) -> np.dtype:
        return np.dtype([("tag", np.uint32), ("n", np.min_scalar_type(self.min_count))])

    def _tallies(
        self, shard: pa.Table, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        tallies = as_records(
            self._tally_type, tag=keys, n=np.minimum(counts, self.min_count)
        )
        return encode_messages(shard, keys >> np.uint64(32), tallies)

    def _sieve(self, mail: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Tells which of some hashes the answers to a shard's tallies call frequent."""
        routes, tags = decode_messages(mail, np.uint32)
        frequent = HashIndex(np.sort(mix64((routes << 32 | tags).view(np.uint64))))
        return lambda hashes: frequent.positions(mix64(self._keys(hashes))) >= 0

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """The route of each hash above a tag of 32 bits."""
        return hashes // np.uint64(2**32 // self.n_routes + 1)


def _sorted_texts(shard: pa.Table) -> tuple[pa.Array, pa.Array]:
    """The languages and the lower-cased texts, in an order that is the same on every visit."""
    rows = shard.sort_by([(name, "ascending") for name in ("doc_id", "lang", "text")])
    return rows["lang"].combine_chunks(), pc.ascii_lower(rows["text"].combine_chunks())


def _tokenize_shard(shard: pa.Table) -> _ShardWords:
    (langs, texts), parts, n_read = _sorted_texts(shard), [], 0
    for part in iter_slices(texts, _TOKENIZE_SLICE_BYTES):
        data, offsets = utf8_bytes(texts[part])
        starts, lengths = word_spans(data, offsets, WORD)
        bounds = np.searchsorted(starts, offsets)
        languages = np.repeat(hash_words(langs[part]), np.diff(bounds))
        opens_piece = np.zeros(len(starts) + 1, np.bool_)
        opens_piece[bounds] = opens_piece[
            np.searchsorted(starts, np.flatnonzero(byte_class_mask(data, PIECE_END)))
        ] = True
        hashes = hash_spans(data, starts, lengths) ^ languages
        parts.append((n_read + starts, languages, hashes, ~opens_piece[1:]))
        n_read += len(data)
    return _ShardWords(*map(np.concatenate, zip(*parts)))


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each hash, and for each number one of its positions, which the hash picks."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    order = stable_argsort(codes)
    firsts = np.cumsum(counts) - counts
    return (
        codes,
        order[
            firsts + (hashes[order[firsts]] >> np.uint64(32)).view(np.int64) % counts
        ],
    )


def _count_by_hash(
    hashes: np.ndarray, starts: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    codes, at = _factorize_hashes(hashes)
    return hashes[at], as_records(
        _COUNT_DTYPE,
        hash=hashes[at],
        n=np.bincount(codes),
        start=starts[at],
        n_words=n_words,
    )


def _phrase_hashes(word_hashes: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda so_far, word: mix64(so_far) + word, word_hashes)
