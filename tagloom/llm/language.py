"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.joins import broadcast_model
from tagloom.llm.words import (
    ALPHANUMERIC,
    map_texts,
    lookup_positions,
    mix64,
    iter_slices,
    split_words,
    struct_array,
    text_column,
    utf8_bytes,
)
from tagloom.plans.bounded import TooLargeError, collect_bounded

UNDETERMINED = "und"
# Limits the broadcast matrix (languages x buckets) to 256 MB.
MAX_MATRIX_CELLS = 2**26

# Floor on the standard deviation: a tiny training set has nearly equal counts, which do not reflect the true variance.
_MIN_DEVIATION = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier: sorted languages, their log priors and per-language log probabilities of n-gram buckets.

    `totals` holds each language's smoothed n-gram count, which is the denominator of its probabilities.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    totals: np.ndarray
    smoothing: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its posterior probability `score`, using only the full text and without a shuffle.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
        Ties go to the first language in code point order. Duplicate rows get identical results.
        """
        prediction = self._guess(docs)
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float = 0.8, max_z_score: float = 2.0
    ) -> DataFrame:
        """Keep documents that score at least `min_score` for their predicted language and are not outliers for it.

        The score only ranks the trained languages, so gibberish can pass the threshold too. A text is an outlier if
        its mean n-gram log probability is more than `max_z_score` standard deviations below that of the language's
        training texts. Texts with no letters are always dropped. If the model has no languages, all other texts are
        kept. The schema is unchanged.
        """
        if not self.languages:
            return docs.filter(text_column().rlike(r"\p{L}"))
        model = broadcast_model(docs.sparkSession, self)
        return docs.filter(
            map_texts(
                lambda texts: model.value._recognise(texts, min_score, max_z_score),
                "boolean",
            )
        )

    def _guess(self, docs: DataFrame) -> Column:
        model = broadcast_model(docs.sparkSession, self)
        return map_texts(
            lambda texts: model.value._classify(texts), "language string, score double"
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        predicted, score = self._likeliest(texts, self._ngrams(texts))
        return struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=score,
        )

    def _recognise(
        self, texts: pa.Array, min_score: float, max_z_score: float
    ) -> pa.Array:
        ngrams = self._ngrams(texts)
        predicted, score = self._likeliest(texts, ngrams)
        # Weight all words equally so that a single long key or code does not get the whole text rejected.
        ngrams_per_word = np.bincount(
            ngrams.codes, minlength=len(ngrams.words.vocabulary)
        )
        is_inlier = np.zeros(len(texts), np.bool_)
        for language in np.unique(predicted[predicted < len(self.languages)]):
            margins = ngrams.per_word(
                self._margins(language, max_z_score)
            ) / np.maximum(ngrams_per_word, 1)
            is_inlier |= (predicted == language) & (ngrams.per_text(margins) >= 0)
        return pa.array(is_inlier & (score >= min_score))

    def _margins(self, language: int, max_z_score: float) -> np.ndarray:
        """Return each bucket's log probability minus the language's outlier threshold.

        Uses leave-one-out counts so that a training text does not inflate its own score. Unseen n-grams are included.
        """
        log_probs = self.log_probabilities[language].astype(np.float64)
        counts = np.rint(np.exp(log_probs) * self.totals[language] - self.smoothing) * (
            log_probs < 0
        )
        log_counts = np.log(np.maximum(counts - 1, 0) + self.smoothing)
        weights = counts / max(counts.sum(), 1)
        mean = (weights * log_counts).sum()
        stddev = np.sqrt((weights * (log_counts - mean) ** 2).sum())
        return log_counts - mean + max_z_score * max(stddev, _MIN_DEVIATION)

    def _likeliest(
        self, texts: pa.Array, ngrams: _Ngrams
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            log_likelihoods = np.column_stack(
                [
                    ngrams.per_text(ngrams.per_word(row))
                    for row in self.log_probabilities
                ]
            )
            # Each character appears in n-grams of every order, so divide by `max_order` to avoid overcounting it.
            logits = self.log_priors + log_likelihoods[has_letter] / self.max_order
            predicted[has_letter] = logits.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return predicted, score

    def _ngrams(self, texts: pa.Array) -> _Ngrams:
        return _Ngrams(texts, self.max_order, self.log_probabilities.shape[1])


class _Ngrams:
    """Sparse matrix product (texts x words x n-grams) that scores each distinct word only once."""

    def __init__(self, texts: pa.Array, max_order: int, n_buckets: int):
        self.words = split_words(texts, ALPHANUMERIC)
        self.codes, self._buckets = _hashed_ngrams(
            self.words.vocabulary, max_order, n_buckets
        )
        self._owners = self.words.owners
        self._n_texts = len(texts)

    def per_word(self, bucket_scores: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.codes, bucket_scores[self._buckets], len(self.words.vocabulary)
        )

    def per_text(self, word_scores: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, word_scores[self.words.codes], self._n_texts)


def fit_language_identifier(
    docs: DataFrame,
    max_order: int = 4,
    n_buckets: int = 2**18,
    smoothing: float = 0.1,
    cells_per_task: int = 2**23,
) -> LanguageIdentifier:
    """Fit the classifier from n-gram counts per `lang`. Rows with a null `lang` or no letters are ignored.

    Counts are pre-aggregated within each task, so a dominant language does not skew the shuffle. A task flushes its
    counts at the end and whenever they reach `cells_per_task`, regardless of how many batches it reads.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra cell after the last bucket holds the document count.
        counts = defaultdict(lambda: np.zeros(n_buckets + 1))
        for language, texts in _texts_by_language(batches):
            if language not in counts and len(counts) * n_buckets >= cells_per_task:
                yield from _counts_to_batches(counts)
                counts.clear()
            words = split_words(texts, ALPHANUMERIC)
            codes, buckets = _hashed_ngrams(words.vocabulary, max_order, n_buckets)
            counts[language][:-1] += np.bincount(
                buckets, np.bincount(words.codes)[codes], n_buckets
            )
            counts[language][-1] += len(texts)
        yield from _counts_to_batches(counts)

    labelled = docs.select(
        F.col("lang").cast("string"), text_column().alias("text")
    ).dropna()
    totals = (
        labelled.mapInArrow(count_ngrams, "lang string, bucket bigint, n double")
        .groupBy("lang", "bucket")
        .sum("n")
    )
    cells = collect_bounded(totals, MAX_MATRIX_CELLS, "the table of n-gram counts")
    languages = cells["lang"].unique().sort()
    if len(languages) * n_buckets > MAX_MATRIX_CELLS:
        raise TooLargeError(
            f"{len(languages):,} languages need fewer than {n_buckets:,} buckets to be broadcast"
        )

    counts = np.zeros((len(languages), n_buckets + 1))
    counts[lookup_positions(cells["lang"], languages), cells["bucket"].to_numpy()] = (
        cells["sum(n)"].to_numpy()
    )
    n_docs = counts[:, -1]
    is_seen = counts[:, :-1].any(axis=0)
    smoothed = counts[:, :-1][:, is_seen] + smoothing
    # N-grams unseen in every language are uninformative, so their buckets stay at zero.
    log_probabilities = np.zeros((len(languages), n_buckets), np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    names = tuple(languages.to_pylist())
    log_priors = np.log(n_docs / n_docs.sum())
    return LanguageIdentifier(
        names, log_priors, log_probabilities, max_order, smoothed.sum(axis=1), smoothing
    )


def _texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield (language, texts) slices, skipping texts with no letters."""
    for batch in batches:
        languages = pc.if_else(_has_letter(batch["text"]), batch["lang"], None)
        for language in languages.drop_null().unique():
            texts = batch["text"].filter(pc.equal(languages, language))
            yield from (
                (language.as_py(), texts[chunk]) for chunk in iter_slices(texts)
            )


def _counts_to_batches(counts: Mapping[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, cells in counts.items():
        buckets = np.flatnonzero(cells)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": cells[buckets],
            }
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _hashed_ngrams(
    vocabulary: pa.Array, max_order: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each lowercased, space-padded word and return (word indices, buckets)."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )

    hashes = np.zeros(len(code_points), np.uint64)
    has_letter = np.zeros(len(code_points), np.bool_)
    codes, buckets = [], []
    for offset in range(max_order):
        last_chars = code_points[offset:]
        hashes = mix64(hashes[: len(last_chars)] + last_chars)
        has_letter = has_letter[: len(last_chars)] | (last_chars != ord(" "))
        is_ngram = has_letter & (
            word_indices[: len(last_chars)] == word_indices[offset:]
        )
        codes.append(word_indices[offset:][is_ngram])
        buckets.append((hashes[is_ngram] % np.uint64(n_buckets)).astype(np.int32))
    return np.concatenate(codes), np.concatenate(buckets)
