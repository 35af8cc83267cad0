"""Licence scanning with a positional index of rare words, using only built-in Spark functions.

The index maps each template's highest-IDF required words to postings of (template, word offset). Each occurrence of an
indexed word in a file votes for a template start position. When all postings of a template agree on a position, its
key phrases are verified and the rest of its text is scored by IDF-weighted coverage.
The scan runs within each row, so the corpus is never shuffled and there are no hot keys.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant, string_array
from tagloom.functions.text import lower_case
from tagloom.llm.licence_templates import STANDARD_TEMPLATES, Template
from tagloom.llm.words import ALPHANUMERIC
from tagloom.plans.bounded import TooLargeError
from tagloom.plans.joins import temp_column_name
from tagloom.plans.storage import stored

# The index is embedded in the query plan, so this limit keeps the plan small.
MAX_TEMPLATE_WORDS = 100_000
POSTINGS_PER_TEMPLATE = 3

# A vote is packed into one integer: the template id in these low bits and the start position above them.
_TEMPLATE_BITS = 20
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# List separators individually: Java regex classes use a lookup table for single characters but test ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(ALPHANUMERIC, chr(code))
)
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, n_postings: int, words: array<struct<word: string, offset: int, share: double>>,"
    " phrases: array<struct<words: array<string>, offset: int>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.6,
    slack: int = 4,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_words`, `matches`, `labels` (sorted and distinct) and `score` (highest match coverage, or 0 if none).

    Each match has the zero-based word `position` of its rarest key phrase, its `template` index, its `label` and its
    `coverage`: the IDF-weighted fraction of template words found within `slack` words of their expected position.
    Matches may overlap. A null or empty text has no words and no matches, and duplicate rows get identical results.
    When key phrases or words tie on IDF, the first is treated as the rarest. A very long text is scanned in full by a
    single task. Empty input returns an empty result.

    By default all columns are retained and the texts are read twice: once for IDF and once for matching. If `keep`
    lists the columns to retain, the texts are read once and those columns are materialised together with the extracted
    template words.
    """
    template_words = [_tokenize_template(template.wording) for template in templates]
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise TooLargeError(
            f"the templates have more than {MAX_TEMPLATE_WORDS:,} words"
        )
    vocabulary = sorted({word for tokens in template_words for word in tokens})
    extracted_col = temp_column_name()
    df = docs.withColumn(extracted_col, _extract_template_words(templates, vocabulary))
    if keep is not None:
        df = stored(df.select(*keep, extracted_col))
    index = _TemplateIndex(
        templates,
        inverse_document_frequencies(df, vocabulary, F.col(extracted_col)["present"]),
        slack,
    )

    def find_matches(words: Column) -> Column:
        matches = F.transform(
            index.candidates(words), lambda vote: index.verify(words, vote)
        )
        return F.sort_array(
            F.filter(matches, lambda match: match["coverage"] >= min_coverage)
        )

    matches_col = temp_column_name()
    matches = F.col(matches_col)
    output_columns = {
        "n_words": F.col(extracted_col)["n_words"],
        "matches": matches,
        "labels": F.sort_array(F.array_distinct(matches["label"])),
        "score": F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)),
    }
    words = F.split(F.col(extracted_col)["outline"], " ")
    return (
        df.withColumn(matches_col, _let(words, find_matches))
        .withColumns(output_columns)
        .drop(extracted_col, matches_col)
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str], doc_terms: Column | None = None
) -> dict[str, float]:
    """Compute the smoothed IDF of each `vocabulary` word over all documents.

    `doc_terms` optionally provides the precomputed distinct vocabulary words of each document.
    """
    if doc_terms is None:
        doc_terms = F.array_intersect(
            _tokenize_text(vocabulary), string_array(vocabulary)
        )
    # The empty string is never a word, so use it as a sentinel to count the documents in the same pass.
    doc_counts = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


class _TemplateIndex:
    """A positional index whose postings and templates are embedded in the query plan as literals."""

    def __init__(
        self, templates: Sequence[Template], idf: Mapping[str, float], slack: int
    ):
        postings, template_records = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words = _tokenize_template(template.wording)
            weights = [idf[word] for word in words]
            phrases = [
                _locate_key_phrase(phrase, words)
                for phrase in template.key_phrases or [template.wording]
            ]
            phrases.sort(key=lambda phrase: -sum(weights[offset] for offset in phrase))
            rarest_offsets = sorted(phrases[0], key=lambda offset: -weights[offset])[
                :POSTINGS_PER_TEMPLATE
            ]
            for offset in rarest_offsets:
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )
            total_idf = sum(weights)
            entries = [
                {"word": word, "offset": i, "share": idf[word] / total_idf}
                for i, word in enumerate(words)
            ]
            template_records.append(
                {
                    "label": template.label,
                    "n_postings": len(rarest_offsets),
                    "words": entries,
                    "phrases": [
                        {"words": words[span.start : span.stop], "offset": span.start}
                        for span in phrases
                    ],
                }
            )
        self._rare_words = list(postings)
        self._postings = constant(postings, _POSTINGS_TYPE)
        self._templates = constant(template_records, _TEMPLATES_TYPE)
        self._shifts = constant(sorted(range(-slack, slack + 1), key=abs), "array<int>")

    def candidates(self, words: Column) -> Column:
        """Return the packed (start, template) votes on which all postings of the template agree."""

        def get_votes(position: Column) -> Column:
            def encode_vote(posting: Column) -> Column:
                return (
                    F.shiftleft(
                        (position - posting["offset"]).cast("bigint"), _TEMPLATE_BITS
                    )
                    + posting["template"]
                )

            return F.transform(self._postings[words[position]], encode_vote)

        def filter_candidates(votes: Column) -> Column:
            def has_all_postings(vote: Column, i: Column) -> Column:
                return (
                    F.get(
                        votes, i + self._templates[_template_id(vote)]["n_postings"] - 1
                    )
                    == vote
                )

            return F.filter(votes, has_all_postings)

        rare_positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(self._rare_words), i))
        )
        return _let(
            F.sort_array(F.flatten(F.transform(rare_positions, get_votes))),
            filter_candidates,
        )

    def verify(self, words: Column, vote: Column) -> Column:
        """Return the match struct for a candidate vote, or null if a key phrase is missing."""
        template = self._templates[_template_id(vote)]
        start = F.shiftright(vote, _TEMPLATE_BITS).cast("int")

        def matches_phrase(phrase: Column, shift: Column | int) -> Column:
            phrase_start = start + phrase["offset"] + shift
            word_matches = F.transform(
                phrase["words"],
                lambda word, i: F.get(words, phrase_start + i).eqNullSafe(word),
            )
            return F.array_min(word_matches)

        def add_coverage(acc: Column, entry: Column) -> Column:
            expected_position = start + entry["offset"]
            is_near = F.exists(
                self._shifts,
                lambda shift: F.get(words, expected_position + shift) == entry["word"],
            )
            return acc + F.when(is_near, entry["share"]).otherwise(0.0)

        anchor = template["phrases"][0]
        has_all_phrases = F.forall(
            template["phrases"],
            lambda phrase: F.exists(
                self._shifts, lambda shift: matches_phrase(phrase, shift)
            ),
        )
        match = F.struct(
            (start + anchor["offset"]).cast("bigint").alias("position"),
            _template_id(vote).alias("template"),
            template["label"].alias("label"),
            F.round(F.aggregate(template["words"], F.lit(0.0), add_coverage), 9).alias(
                "coverage"
            ),
        )
        return F.when(matches_phrase(anchor, 0) & has_all_phrases, match)


def _template_id(vote: Column) -> Column:
    return vote.bitwiseAND(2**_TEMPLATE_BITS - 1).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row rather than once per array element in `body`."""
    return F.transform(F.array(value), body)[0]


def _extract_template_words(
    templates: Sequence[Template], vocabulary: Sequence[str]
) -> Column:
    """Build a struct of the scan inputs for a text: `n_words`, the distinct template words `present`, and `outline`.

    `outline` joins the text's words with single spaces, replacing words that appear in no template with empty strings.
    It is empty if no template has all of its key phrase words in the text, since no match is then possible.
    """
    key_words = [
        _tokenize_template(" ".join(template.key_phrases or [template.wording]))
        for template in templates
    ]

    def build_struct(words: Column, doc_terms: Column) -> Column:
        def contains_all(required_words: Column) -> Column:
            return F.forall(
                required_words, lambda word: F.array_contains(doc_terms, word)
            )

        may_match = F.exists(constant(key_words, "array<array<string>>"), contains_all)
        outline = F.array_join(
            F.transform(
                words, lambda word: F.when(word.isin(vocabulary), word).otherwise("")
            ),
            " ",
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            doc_terms.alias("present"),
            F.when(may_match, outline).otherwise("").alias("outline"),
        )

    def extract(words: Column) -> Column:
        return _let(
            F.array_intersect(words, string_array(vocabulary)),
            lambda terms: build_struct(words, terms),
        )

    return _let(_tokenize_text(vocabulary), extract)


def _tokenize_text(vocabulary: Sequence[str]) -> Column:
    """Split `text` into lowercased words. Comparison with `vocabulary` words is case-insensitive for A-Z only."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if all(word.isascii() for word in vocabulary):
        # Full lowercasing is much faster, and only the Kelvin sign can make it turn a non-ASCII word into an ASCII one.
        lowercased = F.when(text.contains("\N{KELVIN SIGN}"), lowercased).otherwise(
            lower_case(text)
        )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(f"{ALPHANUMERIC}+", text.translate(_LOWER_CASE))


def _locate_key_phrase(phrase: str, words: list[str]) -> range:
    """Return the word offsets of the first occurrence of a key phrase in its template."""
    phrase_words = _tokenize_template(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(f"the key phrase {phrase!r} is not part of its template")
