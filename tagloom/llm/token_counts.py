"""Count tokens for a unigram vocabulary using a Viterbi pass that does not materialise the tokens."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagloom.llm.joins import broadcast_model
from tagloom.llm.words import Words, iter_slices, struct_array, text_column, utf8_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to score an unknown character, as in unigram tokenizers.
UNKNOWN_PENALTY = 10.0
# In a vocabulary of typical size, the piece of rank r has a probability of about 1 / (10 r).
ZIPF_SCALE = 10
# A task clears its token count cache once the cached words exceed this many characters in total.
MAX_CACHED_CHARACTERS = 6_000_000
# Words are deduplicated within slices of this size, so Python handles each distinct word once per slice.
SLICE_BYTES = 4 * 2**20

# A segment's `n_tokens` and `n_encoded` are packed into one integer so that a single sum aggregates both.
_ENCODED_UNIT = 2**32
# Serialised protobuf `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`. Appending it to a
# model preserves the whitespace of segments that are already normalised.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and text normalisation settings.

    `normalizer` is a serialised SentencePiece model used to normalise text. If it is None, a space marker is prepended
    to the text and replaces each space. With `byte_fallback`, an unknown character counts as one token per byte;
    otherwise a run of unknown characters counts as one token.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load pieces and scores from a SentencePiece model file.

        For a unigram model, token counts match the tokenizer exactly. A BPE model stores merge ranks instead of
        scores. These are converted to log probabilities using Zipf's law, so its token counts are approximate.
        """
        serialised = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialised)
        ids = range(model.get_piece_size())
        exclusions = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(id_): model.get_score(id_)
            for id_ in ids
            if not any(fn(id_) for fn in exclusions)
        }
        if (
            all(score.is_integer() for score in scores.values())
            and min(scores.values()) < -len(scores) / 2
        ):
            scores = {
                piece: float(np.float32(-math.log(ZIPF_SCALE * rank)))
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)), serialised)


def token_count(spark: SparkSession, vocabulary: UnigramVocabulary) -> Column:
    """Return the token count of the `text` column, excluding BOS and EOS tokens; 0 for null or empty text."""
    return _token_counts_column(spark, vocabulary, verify=False)["n_tokens"]


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, verify: bool = False
) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the best-scoring segmentation of the full text, without a shuffle.

    Scores are summed in double precision. At every position, ties are broken by the longest final piece. Null or
    empty text has 0 tokens, and duplicate rows get the same count. Each text is held in memory by a single task,
    regardless of length. Empty input produces empty output.

    With `verify`, each uncached word is also encoded with the vocabulary's source SentencePiece model, and
    `n_encoded` is the number of tokens that model emits for the text. For a BPE model, this is the exact count.
    """
    counts = _token_counts_column(docs.sparkSession, vocabulary, verify)
    new_columns = {"n_tokens": counts["n_tokens"]}
    return docs.withColumns(
        new_columns | {"n_encoded": counts["n_encoded"]} if verify else new_columns
    )


def _token_counts_column(
    spark: SparkSession, vocabulary: UnigramVocabulary, verify: bool
) -> Column:
    if verify and vocabulary.normalizer is None:
        raise ValueError("only a vocabulary from a SentencePiece model can be verified")
    vocabulary_bc = broadcast_model(spark, vocabulary)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _CachingTokenCounter(vocabulary_bc.value, verify)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    counter.count(texts[chunk])
                    for chunk in iter_slices(texts, SLICE_BYTES)
                ]
            )

    return F.arrow_udf(count, "n_tokens bigint, n_encoded bigint")(text_column())


class _CachingTokenCounter:
    """Token counter that splits texts into segments and caches the segment counts within a task."""

    def __init__(self, vocabulary: UnigramVocabulary, verify: bool):
        pieces = vocabulary.scores
        model = vocabulary.normalizer
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer = SentencePieceProcessor(model_proto=model) if model else None
        self._encoder = (
            SentencePieceProcessor(model_proto=model + _KEEP_SPACES) if verify else None
        )
        self._alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        self._unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        self._remembered, self._n_characters = {}, 0
        # Each match is (length, score, cost in tokens).
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        # Splitting at word boundaries is safe unless a piece or a run of unknown characters can span one.
        spans_words = SPACE_MARK not in pieces or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self._splits_words = not spans_words

    def count(self, texts: pa.Array) -> pa.Array:
        segments = _split_segments(
            pa.array(map(self._marked, texts.to_pylist()), pa.large_string()),
            self._splits_words,
        )
        packed = self._packed_counts(segments.vocabulary.to_numpy(zero_copy_only=False))
        totals = np.diff(
            np.append(0, np.cumsum(packed[segments.codes]))[segments.bounds]
        )
        return struct_array(
            n_tokens=totals % _ENCODED_UNIT, n_encoded=totals // _ENCODED_UNIT
        )

    def _marked(self, text: str | None) -> str:
        if not text:
            return ""
        return (
            f" {text}".replace(" ", SPACE_MARK)
            if self._normalizer is None
            else self._normalizer.normalize(text)
        )

    def _packed_counts(self, distinct_segments: np.ndarray) -> np.ndarray:
        if self._n_characters > MAX_CACHED_CHARACTERS:
            self._remembered, self._n_characters = {}, 0
        # Sort for CPU cache locality: adjacent segments then share a path through the automaton.
        if misses := sorted(
            filterfalse(self._remembered.__contains__, distinct_segments)
        ):
            packed = np.fromiter(map(self._viterbi, misses), np.int64)
            if self._encoder is not None:
                packed += _ENCODED_UNIT * np.fromiter(
                    map(len, self._encoder.encode(misses, num_threads=1)), np.int64
                )
            self._remembered.update(zip(misses, packed.tolist()))
            self._n_characters += sum(map(len, misses))
        return np.fromiter(
            map(self._remembered.__getitem__, distinct_segments), np.int64
        )

    def _viterbi(self, segment: str) -> int:
        # The automaton yields matches by end position, longest first. Tie-breaking relies on this order.
        matches = self._automaton.iter(segment)
        if not self._alphabet.issuperset(segment):
            matches = heapq.merge(matches, self._unknowns(segment), key=itemgetter(0))

        # Index i holds the best path ending at character i; index -1 holds the empty path.
        n = len(segment)
        best_score = [-math.inf] * n + [0.0]
        n_pieces = [0] * (n + 1)
        last_cost = [1] * (n + 1)
        for end, (length, score, cost) in matches:
            prev_end = end - length
            if (total := best_score[prev_end] + score) > best_score[end]:
                best_score[end], last_cost[end] = total, cost
                n_pieces[end] = n_pieces[prev_end] + (cost or last_cost[prev_end])
        return n_pieces[n - 1]

    def _unknowns(self, segment: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each out-of-vocabulary character. A run of zero-cost matches counts as one token."""
        for position, character in enumerate(segment):
            if character not in self._alphabet:
                yield position, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                )


def _split_segments(normalised_texts: pa.Array, split_on_words: bool) -> Words:
    """Split each text before every run of space markers if `split_on_words`; otherwise keep it as one segment."""
    data, offsets = utf8_bytes(normalised_texts)
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[offsets] = True
    if split_on_words:
        first_byte, second_byte, third_byte = SPACE_MARK.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )
