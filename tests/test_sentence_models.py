"""Tests for ONNX sentence model inference, using a stub model that looks up one embedding per token."""

import numpy as np
import pytest

from tagloom.jobs.features import embed_with_sentence_model
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import rows_of

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

FLOAT, INT64 = 1, 7


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(number * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(number * 8 + 2) + encode_length_delimited(value)
        )
        for number, value in fields
    )


def encode_length_delimited(value: bytes) -> bytes:
    return encode_varint(len(value)) + value


def build_lookup_model(vectors: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single node: output = Gather(vectors, input_ids)."""

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    node = encode_message(
        (1, b"vectors"), (1, b"input_ids"), (2, b"output"), (4, b"Gather")
    )
    initializer = encode_message(
        *[(1, size) for size in vectors.shape],
        (2, FLOAT),
        (8, b"vectors"),
        (9, vectors.tobytes())
    )
    io_fields = [
        (11, encode_value_info(b"input_ids", INT64)),
        (12, encode_value_info(b"output", FLOAT)),
    ]
    graph = encode_message((1, node), (2, b"lookup"), (5, initializer), *io_fields)
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_onnx_model_embeds_truncated_minimally_cleaned_text_and_ignores_padding(
    spark, tmp_path
):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "well": 1, "pump": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(np.array([[9, 9], [1, 0], [0, 1]], np.float32))
    )

    texts = ["<p>WELL</p>pump", "pump " * 200 + "well", None, "unknown"]
    docs = [(row_id, None, None, text) for row_id, text in enumerate(texts * 10)]
    data_dir = write_edge_case_tables(tmp_path, labelled_docs=docs, unlabelled_docs=[])
    embedding_rows = rows_of(
        embed_with_sentence_model(spark, data_dir, onnx_dir=str(tmp_path))
    )
    assert [vector for *_, vector in embedding_rows] == [
        [0.5, 0.5],
        [0, 1],
        [0, 0],
        [9, 9],
    ] * 10
