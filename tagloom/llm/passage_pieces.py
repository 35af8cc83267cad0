"""Task-local steps of duplicate passage detection: split texts into pieces and compare them using a suffix array.

A window is any `window` consecutive bytes of a text. Its anchor (minimizer) is the minimum hash of its substrings of
about half that size, so identical windows have the same anchor regardless of position. A piece is a run of windows with
the same anchor. The windows in a piece overlap, so the removed ones always form a single `cut`: a [start, end) byte
range within the piece.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tagloom.llm.bundles import as_records
from tagloom.llm.sorting import is_run_start, runs, stable_argsort
from tagloom.llm.two_stage_sort import common_prefix_lengths, sort_suffixes
from tagloom.llm.words import concatenated_ranges, uint64_windows, mix64

NO_CUT = (np.iinfo(np.int16).max, 0)

_WINDOWS_PER_STEP = 2**15


class PieceLocations(NamedTuple):
    """Byte offsets, window counts and hashed anchors of pieces within a block."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def take(self, rows: np.ndarray) -> PieceLocations:
        return PieceLocations(*(column[rows] for column in self))


class DeduplicatedPieces:
    """Pieces deduplicated by content. `distinct` holds those with the smallest `doc_id`, and `rows` their indices."""

    def __init__(self, pieces: np.ndarray):
        data = np.ascontiguousarray(pieces["bytes"])
        values = pa.Array.from_buffers(
            pa.binary(data.shape[1]), len(data), [None, pa.py_buffer(data)]
        )
        encoded = values.dictionary_encode()
        doc_ids = pieces["doc_id"].copy()
        self._codes = encoded.indices.to_numpy()
        self._n_bytes = pieces["n_bytes"].copy()
        min_doc_ids, self.rows = np.full(
            (2, len(encoded.dictionary)), np.iinfo(np.int64).max
        )
        np.minimum.at(min_doc_ids, self._codes, doc_ids)
        self._is_later = doc_ids > min_doc_ids[self._codes]
        self.rows[self._codes[~self._is_later]] = np.flatnonzero(~self._is_later)
        self.distinct = pieces.take(self.rows)

    def unfold(self, distinct_cuts: np.ndarray) -> np.ndarray:
        """Map `distinct_cuts` back to all input pieces. Duplicates with a larger `doc_id` are cut entirely."""
        cuts = distinct_cuts.take(self._codes, axis=0)
        cuts[self._is_later, 0], cuts[self._is_later, 1] = (
            0,
            self._n_bytes[self._is_later],
        )
        return cuts


def anchor_bytes(window: int) -> int:
    return max(1, (window - 1) // 2)


def piece_dtype(window: int) -> np.dtype:
    """Return the dtype of a serialized piece. Its `bytes` are incremented by one (safe for UTF-8) and zero-padded."""
    fields = [
        ("key", np.int64),
        ("doc_id", np.int64),
        ("number", np.int32),
        ("n_bytes", np.int16),
    ]
    return np.dtype(
        [*fields, ("bytes", np.uint8, (2 * window - anchor_bytes(window) + 1,))]
    )


def empty_cuts(n_pieces: int) -> np.ndarray:
    return np.full((n_pieces, 2), NO_CUT, np.int16)


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> PieceLocations:
    """Split the texts delimited by `offsets` into ordered pieces. Each window of a text is in exactly one piece."""
    n_windows = max(0, len(data) - window + 1)
    max_run = window - anchor_bytes(window) + 1
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window + 1, 0)] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for pos in range(0, n_windows, _WINDOWS_PER_STEP):
        min_hashes = _rolling_min_hashes(
            data[pos : pos + _WINDOWS_PER_STEP + window - 1],
            anchor_bytes(window),
            max_run,
        )
        run_starts = np.flatnonzero(
            is_run_start(min_hashes) | is_boundary[pos : pos + len(min_hashes)]
        )
        starts.append(pos + run_starts)
        anchors.append(mix64(min_hashes.take(run_starts)))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    sizes = np.diff(starts, append=n_windows)
    text_ends = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    # Only repetitive text keeps one anchor for more than `max_run` windows. Split such runs into multiple pieces.
    n_pieces = np.where(
        starts + window <= text_ends, (sizes + max_run - 1) // max_run, 0
    )
    run_ids = np.repeat(np.arange(len(starts)), n_pieces)
    shifts = max_run * concatenated_ranges(0, n_pieces)
    return PieceLocations(
        starts[run_ids] + shifts,
        np.minimum(sizes[run_ids] - shifts, max_run),
        anchors[run_ids],
    )


def piece_records(
    data: np.ndarray, locations: PieceLocations, window: int, **fields: np.ndarray
) -> np.ndarray:
    """Build `piece_dtype` records from the bytes at `locations` and the additional `fields`."""
    (width,), n_bytes = (
        piece_dtype(window)["bytes"].shape,
        locations.n_windows + window - 1,
    )
    rows = sliding_window_view(np.pad(data + 1, (0, width)), width)[locations.starts]
    rows *= np.tri(width, k=-1, dtype=np.uint8).take(n_bytes, axis=0)
    return as_records(piece_dtype(window), bytes=rows, n_bytes=n_bytes, **fields)


def find_duplicate_cuts(
    pieces: np.ndarray, window: int, shard_bytes: int
) -> np.ndarray:
    """Return each piece's cut, covering the windows that also occur in a piece with a smaller `doc_id`.

    Identical windows must be in pieces with the same `key`. Pieces are sharded into suffix arrays of about
    `shard_bytes`, and a key is never split across shards.
    """
    order = stable_argsort(pieces["key"])
    cuts = empty_cuts(len(pieces))
    key_starts, _ = runs(pieces["key"][order])
    shard_ids = np.cumsum(pieces["n_bytes"][order])[key_starts] // shard_bytes
    for start, stop in pairwise(
        [*key_starts[is_run_start(shard_ids)].tolist(), len(pieces)]
    ):
        cuts[order[start:stop]] = _find_cuts_in_shard(
            pieces.take(order[start:stop]), window
        )
    return cuts


def _find_cuts_in_shard(pieces: np.ndarray, window: int) -> np.ndarray:
    sizes = pieces["n_bytes"] + 1
    cuts = empty_cuts(len(pieces))
    text = pieces["bytes"][
        np.arange(pieces["bytes"].shape[1], dtype=np.int16) < sizes[:, None]
    ]
    suffixes = sort_suffixes(text)
    # Suffixes that start with the same window are adjacent in the suffix array.
    matches_previous = np.append(False, common_prefix_lengths(text, suffixes) >= window)
    matches = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    is_group_start = ~matches_previous[matches]
    piece_starts = np.cumsum(sizes) - sizes
    piece_ids = np.searchsorted(piece_starts, suffixes[matches], "right") - 1
    doc_ids = pieces["doc_id"][piece_ids]
    is_dup = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    piece_ids, starts = piece_ids[is_dup], (
        suffixes[matches] - piece_starts[piece_ids]
    )[is_dup].astype(np.int16)
    np.minimum.at(cuts[:, 0], piece_ids, starts)
    np.maximum.at(cuts[:, 1], piece_ids, starts + window)
    return cuts


def _rolling_min_hashes(data: np.ndarray, width: int, n_substrings: int) -> np.ndarray:
    """Return the minimum hash of the next `n_substrings` substrings of `width` bytes at each byte offset."""
    words64 = uint64_windows(data, "<").copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset, salt in zip(
        range(0, width, 8), mix64(np.arange(width, dtype=np.uint64)).tolist()
    ):
        # Left-shift the multiplier to discard bytes past the end of the substring.
        multiplier = ((salt | 1) << 8 * max(0, offset + 8 - width)) % 2**64
        hashes += words64[offset : offset + len(hashes)] * np.uint64(multiplier)
    n_covered = 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes
