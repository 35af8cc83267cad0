"""Loaders for pretrained sentence models. Each runs on the executors and requires optional dependencies there."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

import numpy as np

DEFAULT_MODEL = "all-MiniLM-L6-v2"


class SentenceModel(Protocol):
    """Interface for models with an `encode` method compatible with sentence-transformers."""

    def encode(self, texts: Sequence[str], batch_size: int) -> np.ndarray: ...


ModelLoader = Callable[[], SentenceModel]


def sentence_transformer(name_or_path: str = DEFAULT_MODEL) -> ModelLoader:
    """Return a loader for the sentence-transformers model with the given name or path."""

    def load() -> SentenceModel:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install sentence-transformers on the executors to use this model"
            ) from error
        return SentenceTransformer(name_or_path)

    return load


def onnx_model(model_dir: str) -> ModelLoader:
    """A transformer exported as model.onnx and tokenizer.json, in a folder that each executor has locally."""
    return partial(_OnnxModel, model_dir)


class _OnnxModel:
    """Mean-pools the token embeddings in the ONNX model's first output."""

    def __init__(self, model_dir: str):
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "install onnxruntime and tokenizers on the executors to use this model"
            ) from error
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)
        self._tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self._tokenizer.enable_padding()

    def encode(self, texts: Sequence[str], batch_size: int) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(list(texts))
        ids = np.array([encoding.ids for encoding in encodings], np.int64)
        mask = np.array([encoding.attention_mask for encoding in encodings], np.int64)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        embeddings = self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )[0]
        return (embeddings * mask[..., None]).sum(axis=1) / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )
