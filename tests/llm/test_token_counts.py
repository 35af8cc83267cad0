"""Test token counts against the SentencePiece and Hugging Face Tokenizers unigram encoders."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tagloom.llm import jobs
from tagloom.llm.token_counts import (
    SPACE_MARK,
    UnigramVocabulary,
    count_tokens,
    token_count,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_rows, read_rows, write_tables


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER)


def unigram_encoder(vocabulary):
    fallbacks = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256 * vocabulary.byte_fallback)
    ]
    return Unigram(
        [("<unk>", 0.0), *fallbacks, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


def unigram_model_file(scores):
    """Serialize a SentencePiece model as protobuf, with each piece's text, score and type, and default settings."""

    def encode_piece(piece, score, piece_type):
        body = (
            b"\x0a"
            + bytes([len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return b"\x0a" + bytes([len(body)]) + body

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(piece, score, 1) for piece, score in scores.items()
    )


def collect_token_counts(spark, texts, vocabulary, column="n_tokens"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [
        row[column]
        for row in count_tokens(docs, vocabulary, column == "n_encoded")
        .orderBy("doc_id")
        .collect()
    ]


def test_document_token_counts_match_reference_encoders(
    spark, tmp_path, tiny_dir, model_path
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (9_008, f"  two  spaces {SPACE_MARK} "),
        *read_rows(tiny_dir, "documents"),
    ]
    encoder = unigram_encoder(UnigramVocabulary.from_sentencepiece(model_path))
    model = SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (
            doc_id,
            len(encoder.tokenize(model.normalize(text or ""))),
            len(model.encode(text or "")),
        )
        for doc_id, text, *_ in documents
    ]
    counts = jobs.count_tokens(spark, write_tables(tmp_path, documents=documents))
    assert sort_rows(counts.collect()) == sort_rows(expected)


def test_bpe_vocabulary_counts_approximate_native_tokenizer(
    spark, tiny_dir, model_path
):
    texts = [text for _, text, *_ in read_rows(tiny_dir, "documents")]
    expected = sum(
        map(len, SentencePieceProcessor(model_file=str(model_path)).encode(texts))
    )
    counts = jobs.count_tokens(spark, tiny_dir).collect()
    assert sum(row.n_tokens for row in counts) == pytest.approx(expected, rel=0.04)


def test_counts_match_sentencepiece_unigram_model(spark, tmp_path):
    rng = random.Random(14)
    pieces = {"a", "b", SPACE_MARK}
    pieces |= {
        rng.choice(["", SPACE_MARK]) + "".join(rng.choices("abc", k=n % 3 + 2))
        for n in range(40)
    }
    (tmp_path / "unigram.model").write_bytes(
        unigram_model_file({piece: -len(piece) / 2 for piece in sorted(pieces)})
    )
    texts = ["".join(rng.choices("aabbcé  ", k=rng.randint(0, 40))) for _ in range(400)]
    expected = list(
        map(
            len,
            SentencePieceProcessor(model_file=str(tmp_path / "unigram.model")).encode(
                texts
            ),
        )
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(tmp_path / "unigram.model")
    assert (
        collect_token_counts(spark, texts, vocabulary)
        == collect_token_counts(spark, texts, vocabulary, "n_encoded")
        == expected
    )


def test_vocabulary_without_model_supports_count_column_but_rejects_verify(spark):
    docs = spark.createDataFrame([("aa",)], "text string")
    vocabulary = UnigramVocabulary({"a": -1.0, SPACE_MARK: -1.0})
    assert docs.select(token_count(spark, vocabulary)).first()[0] == 3
    with pytest.raises(ValueError, match="SentencePiece"):
        count_tokens(docs, vocabulary, verify=True)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("alphabet", ["abc", f"abcé{SPACE_MARK}"])
def test_handles_score_ties_unknown_characters_and_cross_word_pieces(
    spark, byte_fallback, alphabet
):
    rng = random.Random(11)
    pieces = ["a", "b", SPACE_MARK] + [
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)
    ]
    # Scores proportional to length make nearly all segmentations tie.
    vocabulary = UnigramVocabulary(
        {piece: -float(len(piece)) for piece in pieces}, byte_fallback
    )
    texts = [
        "".join(rng.choices("aabbcé😀 ", k=rng.randint(1, 30))) for _ in range(400)
    ]
    encoder = unigram_encoder(vocabulary)
    expected = [
        len(encoder.tokenize(f" {text}".replace(" ", SPACE_MARK))) for text in texts
    ]
    assert collect_token_counts(spark, texts, vocabulary) == expected
