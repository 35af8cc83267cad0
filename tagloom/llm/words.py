"""Vectorized tokenization of Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.llm.sorting import runs

# Regex character classes that define a word. Both assume ASCII letters are already lowercased.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Bytes of text a task processes at a time. Bounds memory usage regardless of the Arrow batch size.
SLICE_BYTES = 2 * 2**20

_SHORT_SPAN_BYTES = 63


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is vocabulary[codes[bounds[i]:bounds[i + 1]]]."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_column(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string so it can be safely passed to Arrow."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over contiguous slices of whole texts. A slice may exceed `max_bytes` by less than one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, using `iter_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def map_texts(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `kernel(texts, *columns)` as an Arrow UDF, one slice at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(array[rows] for array in arrays))
                for rows in iter_slices(arrays[0])
            ]
        )

    return F.arrow_udf(apply, result_type)(text_column(), *columns)


def map_shards(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, shard_bytes: int
) -> Column:
    """Apply `kernel(texts)` as an Arrow UDF to shards of about `shard_bytes`, which may span several batches."""
    slice_bytes = min(shard_bytes, SLICE_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch, slice_bytes)
        ):
            buffer.append(texts)
            if sum(chunk.nbytes for chunk in buffer) >= shard_bytes - slice_bytes / 2:
                shard, buffer = pa.concat_arrays(buffer), []
                yield kernel(shard)
        if buffer:
            yield kernel(pa.concat_arrays(buffer))

    return F.arrow_udf(apply, result_type)(text_column())


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Lowercase ASCII letters and tokenize each text into runs of characters matching `char_class`.

    `char_class` must match all non-ASCII characters. Null texts produce no words.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_word_byte, is_word_start = _word_byte_masks(data, offsets, char_class)
    values = data[is_word_byte]
    word_offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(values))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(values)
    )
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
    )


def hashed_words(texts: pa.Array, char_class: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like `split_words` and return 64-bit word hashes and `bounds`, without materializing the words."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    starts, lengths = word_spans(data, offsets, char_class)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, char_class: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run matching `char_class` in the output of `utf8_bytes`."""
    is_word_byte, is_word_start = _word_byte_masks(data, offsets, char_class)
    is_word_end = is_word_byte & np.append(is_word_start[1:] | ~is_word_byte[1:], True)
    starts = np.flatnonzero(is_word_start)
    return starts, np.flatnonzero(is_word_end) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span.

    Short spans are hashed in vectorized rounds, each mixing in seven bytes and the remaining length.
    Longer spans fall back to xxHash.
    """
    windows = uint64_windows(data, "<")

    def pack_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return windows[offsets] << (64 - 8 * np.minimum(remaining, 7)).view(
            np.uint64
        ) | remaining.view(np.uint64)

    hashes = mix64(pack_block(starts, lengths))
    pending = np.flatnonzero(lengths > 7)
    for offset in range(7, _SHORT_SPAN_BYTES, 7):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ pack_block(starts[pending] + offset, remaining)
        )
        pending = pending.compress(remaining > 7)
    for span_idx, start, length in zip(
        pending.tolist(), starts[pending].tolist(), lengths[pending].tolist()
    ):
        hashes[span_idx] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a sliding uint64 window at each byte offset from 0 through `len(data)`, zero-padded past the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", np.pad(data, (0, 8)), strides=1)


def chunked_value_counts(
    chunks: Iterable[np.ndarray], buffer_size: int = 2**22
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct values and their counts for each batch of about `buffer_size` values from `chunks`."""
    buffer = []
    for chunk in chain(chunks, [None]):
        if buffer and (chunk is None or sum(map(len, buffer)) >= buffer_size):
            values, buffer = np.concatenate(buffer), []
            values.sort()
            run_starts, counts = runs(values)
            values = values[run_starts]
            yield values, counts
        buffer.append(chunk)


def count_words(texts: pa.Array, char_class: str) -> np.ndarray:
    """Compute `split_words(...).counts` without materializing the words."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return np.diff(
        np.searchsorted(
            np.flatnonzero(_word_byte_masks(data, offsets, char_class)[1]), offsets
        )
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lookup_positions(
    words: pa.Array, vocabulary: pa.Array, default: int = -1
) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or `default` if it is not found."""
    return pc.index_in(words, value_set=vocabulary).fill_null(default).to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concatenated_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def byte_class_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a mask of the bytes in `char_class`, which must match either all non-ASCII characters or none."""
    members = set(re.findall(char_class, bytes(range(256)).decode("latin-1")))
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in members for byte in range(256))),
        np.bool_,
    )


def _word_byte_masks(
    data: np.ndarray, offsets: np.ndarray, char_class: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: bytes that are part of a word, and bytes that start a word."""
    is_word_byte = byte_class_mask(data, char_class)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    return is_word_byte, is_word_start
