"""Tests for looking up the lexicon index of each word in a batch."""

import pyarrow as pa
import pytest

from tagloom.functions.tokens import lookup_indices


@pytest.mark.parametrize("word_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "words", [[], ["x"], ["b", "x", "c"], ["a", "b", "x", "c", "é"] * 3]
)
def test_lookup_indices_returns_first_match_regardless_of_input_size(words, word_type):
    lexicon = ["a", "b", None, "é", "b", "c"]
    indices = lookup_indices(
        pa.array(words, word_type), pa.chunked_array([lexicon[:3], lexicon[3:]])
    )
    assert indices.type == pa.int32()
    assert indices.to_pylist() == [
        lexicon.index(word) if word in lexicon else None for word in words
    ]
