"""Vectorised tokenisers for Arrow batches.

Tokens are only needed for hash table lookups, which run on Arrow batches. Passing each text as a single
string and tokenising it in Arrow takes about a quarter of the CPU time of building a token array in the
JVM and converting it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

_WHITE_SPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\pZ"
# Matches from "http" or "www", even mid-word, up to the next whitespace.
_URL = rf"(?:http|www)[^{_WHITE_SPACE}]+"
_NON_LETTERS = rf"[^a-z{_WHITE_SPACE}]+"
_TERM_SEPARATORS = r"[^\pL\pN_ ]+"
# Characters with a non-zero combining class, all of which are in the first two Unicode planes.
_ACCENTS = f"[{''.join(filter(unicodedata.combining, map(chr, range(0x20000))))}]+"

MIN_WORD_LETTERS = 3
MIN_TERM_CHARACTERS = 2


class Tokens(NamedTuple):
    """The flattened tokens of `n_documents` texts, each with its document's index in the batch."""

    words: pa.Array
    documents: np.ndarray
    n_documents: int


Tokenizer = Callable[[pa.Array], Tokens]


class TokenSource(NamedTuple):
    """A text column and its tokeniser."""

    text: Column
    tokenize: Tokenizer


def candidate_words(texts: pa.Array) -> Tokens:
    """Extract lowercase words of three or more letters after removing URLs and non-letters.

    Non-letters are removed rather than replaced with a space, so "under-five" becomes "underfive".
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_URL}|{_NON_LETTERS}", ""
    )
    return _filter_by_min_length(pc.utf8_split_whitespace(cleaned), MIN_WORD_LETTERS)


def terms(texts: pa.Array, ngrams: int = 1) -> Tokens:
    """Extract tokens of two or more Unicode letters, numbers or underscores, then append n-grams up to `ngrams`."""
    normalized = pc.replace_substring_regex(texts, _TERM_SEPARATORS, " ")
    words, doc_indices, n_documents = _filter_by_min_length(
        pc.split_pattern(normalized, " "), MIN_TERM_CHARACTERS
    )
    ngram_terms = words
    all_terms = [words]
    all_doc_indices = [doc_indices]
    for offset in range(1, ngrams):
        ngram_terms = pc.binary_join_element_wise(
            ngram_terms[:-1], words[offset:], pa.scalar(" ", words.type)
        )
        is_same_doc = doc_indices[:-offset] == doc_indices[offset:]
        all_terms.append(ngram_terms.filter(is_same_doc))
        all_doc_indices.append(doc_indices[offset:][is_same_doc])
    return Tokens(
        pa.concat_arrays(all_terms), np.concatenate(all_doc_indices), n_documents
    )


def unaccented_terms(texts: pa.Array) -> Tokens:
    """Extract `terms` after NFKD normalisation and accent stripping. Other marks act as separators."""
    return terms(
        pc.replace_substring_regex(pc.utf8_normalize(texts, "NFKD"), _ACCENTS, "")
    )


def lookup_indices(words: pa.Array, vocabulary: pa.ChunkedArray) -> pa.Array:
    """Return the first index of each word in `vocabulary`, or null if it is missing.

    The hash table is built on the smaller side, so a large vocabulary needs one scan per batch and little memory.
    """
    if len(vocabulary) <= len(words):
        return pc.index_in(words, value_set=vocabulary)
    matched_indices = np.flatnonzero(
        np.asarray(pc.is_in(vocabulary, value_set=words))
    ).astype(np.int32)
    return pa.array(matched_indices).take(
        pc.index_in(words, value_set=vocabulary.take(matched_indices))
    )


def match_tokens(
    tokens: Tokens, vocabulary: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and word indices of the tokens found in `vocabulary`."""
    word_indices = lookup_indices(tokens.words, vocabulary).fill_null(-1).to_numpy()
    is_matched = word_indices >= 0
    return tokens.documents[is_matched], word_indices[is_matched]


def count_pairs(
    group_ids: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group id, word index) pairs and their counts, e.g. word counts per document."""
    packed_pairs, counts = np.unique(
        (group_ids.astype(np.int64) << 32) | word_indices, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs.astype(np.int32), counts


def group_by_document(
    values: np.ndarray | pa.Array, doc_indices: np.ndarray, n_documents: int
) -> pa.ListArray:
    """Group values into one list per document. `doc_indices` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_documents + 1)).astype(np.int32),
        values,
    )


def _filter_by_min_length(token_lists: pa.ListArray, min_length: int) -> Tokens:
    flat_tokens = token_lists.flatten()
    length_mask = pc.greater_equal(pc.utf8_length(flat_tokens), min_length)
    return Tokens(
        flat_tokens.filter(length_mask),
        pc.list_parent_indices(token_lists).filter(length_mask).to_numpy(),
        len(token_lists),
    )
