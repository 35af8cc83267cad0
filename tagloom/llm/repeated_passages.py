"""Removing the passages that an earlier document already holds, with suffix arrays over shards of the corpus.

One suffix array cannot hold a corpus, so texts are cut into pieces such that equal passages meet in the same shard
(`passage_pieces`). Documents are dealt into blocks once, and three small exchanges follow:

1. Each block reports its anchors, and learns which of them occur more than once. All other pieces stay at home.
2. Each block sends one copy of each remaining piece to the shard of its anchor. The pieces of a crowded anchor are sent
   window by window instead, each by its own hash, so no shard grows with a group of copies or a common line.
3. Each shard sorts its suffixes, reads equal windows off their common prefixes, and tells the blocks what to cut.

Hashes only choose where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tokens import group_by_document
from tagloom.llm.blocks import BLOCK_BYTES, Blocks
from tagloom.llm.bundles import (
    as_records,
    encode_messages,
    decode_messages,
    pack_records,
    unpacked,
)
from tagloom.llm.passage_pieces import (
    DeduplicatedPieces,
    PieceLocations,
    split_into_pieces,
    empty_cuts,
    piece_records,
    piece_dtype,
    find_duplicate_cuts,
)
from tagloom.llm.sorting import HashIndex, is_run_start, runs, stable_argsort
from tagloom.llm.words import (
    concatenated_ranges,
    hash_spans,
    mix64,
    struct_array,
    text_column,
    utf8_bytes,
)

MAX_WINDOW = 10_000

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_CUT_RESULT_DTYPE = np.dtype([("number", np.int32), ("cut", np.int16, (2,))])
# An anchor's key is its route and a tag. It travels in 32 bits: the tag, and below it a small note.
_TAG_BITS, _NOTE_BITS = 27, 5


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 2**17,
    max_anchor_uses: int = 2**14,
) -> DataFrame:
    """Remove every UTF-8 byte that lies in a string of `window` bytes which a document with a smaller `doc_id` holds.

    Per row: its integer `doc_id`, `n_bytes`, the maximal removed `spans` (start, exclusive end) and the `kept` bytes,
    which may end or resume inside a character. Strings are judged on the input and never cross documents. The three
    sizes shape the work alone: the text of a block, that of a suffix array, and the uses that make an anchor crowded.

    A null text is empty, and a very long one is held whole by one task. What a text repeats of itself stays. Rows that
    share an id, repeated ones too, take nothing from each other, and a null id ranks last. Other columns are ignored,
    and an empty table gives an empty result.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    blocks = Blocks(
        docs.select(F.col("doc_id").cast("bigint"), text_column().alias("text")),
        block_bytes,
    )
    steps = _TaskFunctions(window, blocks.n_blocks, shard_bytes, max_anchor_uses)
    shared = blocks.answer(blocks.visit(steps.report_anchors), steps.find_shared)
    verdicts = blocks.answer(blocks.revisit(shared, steps.send_pieces), steps.compare)
    answers = shared.withColumn("is_verdict", F.lit(False)).union(
        verdicts.withColumn("is_verdict", F.lit(True))
    )
    return blocks.revisit(answers, steps.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _TaskFunctions:
    """The functions that run in tasks. There are as many routes for anchors and pieces as there are blocks."""

    window: int
    n_blocks: int
    shard_bytes: int
    max_anchor_uses: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_blocks << _TAG_BITS)).view(np.int64)

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        """The note on each distinct anchor is the binary logarithm of its uses in the block."""
        keys, uses = np.unique(
            self.keys(_Block(docs, self).places.anchors), return_counts=True
        )
        return encode_messages(
            docs,
            keys >> _TAG_BITS,
            (keys << _NOTE_BITS | np.frexp(uses)[1] - 1).astype(np.uint32),
        )

    def find_shared(self, mail: pa.Table) -> pa.Table:
        """Send back the anchors with several uses. The note on each is 1 if it is crowded."""
        senders, records = decode_messages(mail, np.uint32)
        order = stable_argsort(records)
        tags, notes = np.divmod(records[order], 2**_NOTE_BITS)
        firsts, sizes = runs(tags)
        uses = np.repeat(np.add.reduceat(1 << notes.astype(np.int64), firsts), sizes)
        answers = tags << _NOTE_BITS | (uses > self.max_anchor_uses)
        is_shared = uses > 1
        return encode_messages(mail, senders[order[is_shared]], answers[is_shared])

    def send_pieces(self, docs: pa.Table, shared: pa.Table) -> pa.Table:
        pieces = _CandidatePieces(_Block(docs, self), shared, self).outgoing()
        return encode_messages(docs, pieces["key"] >> _TAG_BITS, pieces)

    def compare(self, mail: pa.Table) -> pa.Table:
        senders, pieces = decode_messages(mail, piece_dtype(self.window))
        equal = DeduplicatedPieces(pieces)
        cuts = equal.unfold(
            find_duplicate_cuts(equal.distinct, self.window, self.shard_bytes)
        )
        hit = np.flatnonzero(cuts[:, 1])
        verdicts = as_records(
            _CUT_RESULT_DTYPE, number=pieces["number"][hit], cut=cuts[hit]
        )
        return encode_messages(mail, senders[hit], verdicts)

    def cut(self, docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs, self)
        is_verdict = answers["is_verdict"]
        suspects = _CandidatePieces(block, answers.filter(pc.invert(is_verdict)), self)
        return block.without(
            *suspects.removed(
                unpacked(answers["records"].filter(is_verdict), _CUT_RESULT_DTYPE)
            )
        )


class _Block:
    """The documents of one block as one run of bytes, in an order that is the same on every visit."""

    def __init__(self, docs: pa.Table, steps: _TaskFunctions):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._doc_ids = docs["doc_id"]
        self.data, self._offsets = utf8_bytes(docs["text"].combine_chunks())
        self.places = split_into_pieces(self.data, self._offsets, steps.window)
        self._steps = steps

    def pieces(self, places: PieceLocations) -> DeduplicatedPieces:
        doc_ids = self._doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self._owners(places.starts)
        ]
        keys = self._steps.keys(places.anchors)
        return DeduplicatedPieces(
            piece_records(
                self.data, places, self._steps.window, key=keys, doc_id=doc_ids
            )
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """The result, given runs of bytes to remove whose starts and ends both ascend."""
        owners = self._owners(starts)
        opens = is_run_start(owners) | (starts > np.roll(ends, 1))
        owners = owners[opens]
        starts = starts[opens]
        ends = ends[np.roll(opens, -1)]
        lengths = np.diff(
            np.column_stack([starts, ends]).reshape(-1),
            prepend=0,
            append=len(self.data),
        )
        kept = self.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        n_bytes = np.diff(self._offsets)
        shifts = self._offsets[owners]
        n_removed = np.bincount(owners, ends - starts, len(n_bytes)).astype(np.int64)
        spans = group_by_document(
            struct_array(start=starts - shifts, end=ends - shifts), owners, len(n_bytes)
        )
        columns = {
            "n_bytes": n_bytes,
            "spans": spans,
            "kept": pack_records(kept, n_bytes - n_removed),
        }
        return pa.table({"doc_id": self._doc_ids} | columns)

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1


class _CandidatePieces:
    """The pieces of a block whose anchors are shared: what has to travel for them, and what the verdicts then mean."""

    def __init__(self, block: _Block, shared: pa.Table, steps: _TaskFunctions):
        routes, answers = decode_messages(shared, np.uint32)
        hashes = mix64((routes << _TAG_BITS | answers >> _NOTE_BITS).view(np.uint64))
        order = np.argsort(hashes)
        found = HashIndex(hashes[order]).positions(
            mix64(steps.keys(block.places.anchors).view(np.uint64))
        )
        self._places = block.places.take(np.flatnonzero(found >= 0))
        self._pieces = block.pieces(self._places)
        self._is_crowded = answers[order[found[found >= 0][self._pieces.rows]]] & 1 == 1

        crowded = self._places.take(self._pieces.rows[self._is_crowded])
        self._window_owners = np.repeat(
            np.flatnonzero(self._is_crowded), crowded.n_windows
        )
        self._window_offsets = concatenated_ranges(0, crowded.n_windows).astype(
            np.int16
        )
        starts = concatenated_ranges(crowded.starts, crowded.n_windows)
        own_hashes = hash_spans(block.data, starts, np.full_like(starts, steps.window))
        self._windows = block.pieces(
            PieceLocations(starts, np.ones_like(starts), own_hashes)
        )

    def outgoing(self) -> np.ndarray:
        pieces = np.concatenate(
            [self._pieces.distinct.compress(~self._is_crowded), self._windows.distinct]
        )
        pieces["number"] = np.arange(len(pieces))
        return pieces

    def removed(self, verdicts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the end of each piece's cut, in the bytes of the block."""
        n_whole = np.count_nonzero(~self._is_crowded)
        cuts = empty_cuts(len(self._is_crowded))
        answered = empty_cuts(n_whole + len(self._windows.distinct))
        answered[verdicts["number"]] = verdicts["cut"]
        cuts[~self._is_crowded] = answered[:n_whole]

        window_ends = self._windows.unfold(answered[n_whole:])[:, 1]
        hit = np.flatnonzero(window_ends)
        np.minimum.at(cuts[:, 0], self._window_owners[hit], self._window_offsets[hit])
        np.maximum.at(
            cuts[:, 1],
            self._window_owners[hit],
            self._window_offsets[hit] + window_ends[hit],
        )

        cuts = self._pieces.unfold(cuts)
        hit = np.flatnonzero(cuts[:, 1])
        return tuple(self._places.starts[hit] + cuts[hit].T)
