"""Detect and mask personal data (PII) using bootstrapped contextual extraction.

Identifiers whose format can be validated serve as seeds, and lexical patterns are induced from the surrounding words.
Patterns and instances are scored iteratively over their bipartite graph. Patterns that meet the confidence threshold
are trusted, and detect identifiers that no format covers, such as a local number after the words that usually precede
an international one.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tokens import group_by_document
from tagloom.llm.identifiers import (
    PREFILTER_PATTERN,
    Candidate,
    Span,
    candidates,
    sort_spans,
    find_seed_spans,
)
from tagloom.llm.joins import search_in_blocks
from tagloom.llm.words import map_texts, slice_batches, struct_array, text_column
from tagloom.plans.joins import look_up, temp_column_name
from tagloom.plans.storage import stored

logger = logging.getLogger(__name__)

# Pattern tables larger than this are split into blocks and applied in one pass per block.
BLOCK_BYTES = 64 * 2**20
# Penalty weight of an unlabeled instance when scoring a pattern. Instances of a different kind count in full.
UNKNOWN_WEIGHT = 0.25

_PATTERN_OVERHEAD_BYTES = 128
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, is_learned: boolean, confidence: double>>"
_SPAN = pa.struct(
    zip(Span._fields, [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.float64()])
)
_EDGE = pa.struct(
    {
        "pattern": pa.string(),
        "instance": pa.string(),
        "kinds": pa.list_(pa.string()),
        "seed_kind": pa.string(),
    }
)


def learn_patterns(
    docs: DataFrame, min_confidence: float = 0.7, max_iterations: int | None = None
) -> DataFrame:
    """Learn the trusted patterns of a corpus and return a materialized DataFrame of (pattern, kind, confidence).

    Seeds have confidence 1. A pattern's confidence is the share of its distinct instances that have its most common
    kind, smoothed by adding one to the denominator, so two instances are never enough and duplicate documents have no
    effect. A new instance inherits the kind and confidence of its best trusted pattern, and supports further patterns
    in the next iteration. It is never assigned a kind that its digits rule out, which prevents coincidental contexts
    from drifting to non-PII numbers. Ties go to the kind that sorts last. A corpus without seeds yields no patterns.

    Iterates until no new instances are added, and logs a warning if `max_iterations` is reached before convergence.
    """
    graph = _build_pattern_graph(docs)
    return _bootstrap(graph, graph.dropna(), min_confidence, max_iterations)[0]


def discovery_recall(
    docs: DataFrame, holdout_every: int = 5, min_confidence: float = 0.7
) -> DataFrame:
    """Measure the recall of learned patterns by holding out one in `holdout_every` distinct seeds from learning.

    Returns one row per `kind`, with `n_withheld`, `n_found` (detected by any pattern), `n_right` (detected with the
    correct kind) and `recall` (`n_right / n_withheld`). Only seeds that occur in a lexical pattern are included.
    """
    graph = _build_pattern_graph(docs)
    is_holdout = F.pmod("instance", F.lit(holdout_every)) == 0
    _, instances = _bootstrap(
        graph, graph.dropna().filter(~is_holdout), min_confidence, None
    )
    holdout = (
        graph.dropna()
        .filter(is_holdout)
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"))
    )
    predictions = holdout.join(
        instances.select("instance", F.col("kind").alias("found")), "instance", "left"
    )
    n_holdout = F.count("*")
    n_correct = F.count_if(F.col("found") == F.col("kind"))
    metrics = dict(
        n_withheld=n_holdout,
        n_found=F.count("found"),
        n_right=n_correct,
        recall=n_correct / n_holdout,
    )
    return predictions.groupBy("kind").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def find_personal_data(
    docs: DataFrame, patterns: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add a `spans` column with all seeds in each text and the strings matched by `patterns`.

    A span has a `start` and an exclusive `end` in code points, a `kind`, and `is_learned` if a pattern detected it.
    The highest-confidence match sets its kind and `confidence`, and ties go to the kind that sorts last. Spans are
    ordered by start, then kind. Null and empty texts have no spans. Each text is loaded in full by one task, however
    long it is. Duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    result_col = temp_column_name()
    results = _search(docs, patterns, result_col, block_bytes, masks=False)
    return results.withColumn("spans", F.col(result_col)["spans"]).drop(result_col)


def mask_personal_data(
    docs: DataFrame, patterns: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each span in `text` with its kind, such as <EMAIL>. Merges overlapping spans and preserves nulls."""
    result_col = temp_column_name()
    results = _search(docs, patterns, result_col, block_bytes, masks=True)
    return results.withColumn(
        "text", F.coalesce(F.col(result_col)["masked"], "text")
    ).drop(result_col)


def _build_pattern_graph(docs: DataFrame) -> DataFrame:
    """Materialize the (pattern, instance, kinds) edges, with `kind` set where the instance occurred as a seed."""
    occurrences = docs.select(text_column().alias("text")).mapInArrow(
        _extract_edges,
        "pattern string, instance string, kinds array<string>, seed_kind string",
    )
    # Hash the instances so that the stored graph contains no raw identifiers.
    instance_hash = F.xxhash64("instance").alias("instance")
    return stored(
        occurrences.groupBy("pattern", instance_hash, "kinds").agg(
            F.max("seed_kind").alias("kind")
        )
    )


def _bootstrap(
    graph: DataFrame,
    seed_edges: DataFrame,
    min_confidence: float,
    max_iterations: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the labeled instances: the seeds plus those labeled by the patterns."""
    edges = graph.drop("kind")
    seeds = seed_edges.select("instance", "kind", F.lit(1.0).alias("confidence"))
    instances = stored(_best_kind(seeds))
    for iteration in count(1):
        patterns = stored(_trusted_patterns(edges, instances, min_confidence))
        predictions = look_up(edges, "pattern", patterns, "inner")
        valid_predictions = predictions.filter(
            F.array_contains("kinds", F.col("kind"))
        ).drop("pattern", "kinds")
        n_known = instances.count()
        instances = stored(_best_kind(seeds.unionByName(valid_predictions)))
        if (n_new := instances.count() - n_known) <= 0:
            break
        if iteration == max_iterations:
            logger.warning(
                "patterns have not converged: iteration %d still added %d instances",
                iteration,
                n_new,
            )
            break
    return patterns, instances


def _best_kind(predictions: DataFrame) -> DataFrame:
    best = predictions.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _trusted_patterns(
    edges: DataFrame, instances: DataFrame, min_confidence: float
) -> DataFrame:
    support_by_kind = (
        look_up(edges, "instance", instances)
        .groupBy("pattern", "kind")
        .agg(F.sum(F.coalesce("confidence", F.lit(UNKNOWN_WEIGHT))).alias("support"))
    )
    top_kind = F.max(F.when(F.col("kind").isNotNull(), F.struct("support", "kind")))
    scored = support_by_kind.groupBy("pattern").agg(
        top_kind["kind"].alias("kind"),
        F.round(top_kind["support"] / (F.sum("support") + 1), 9).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= min_confidence)


def _search(
    docs: DataFrame, patterns: DataFrame, result_col: str, block_bytes: int, masks: bool
) -> DataFrame:
    def apply_patterns(
        block: pa.Table, prior_spans_col: Column, with_mask: bool
    ) -> Column:
        predictions = zip(block["confidence"].to_pylist(), block["kind"].to_pylist())
        patterns_bc = docs.sparkSession.sparkContext.broadcast(
            dict(zip(block["pattern"].to_pylist(), predictions))
        )

        def search_texts(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
            spans = _extract_spans(texts, prior_spans, patterns_bc.value)
            masked = (
                _mask_spans(texts, spans)
                if with_mask
                else pa.nulls(len(texts), texts.type)
            )
            return struct_array(spans=spans, masked=masked)

        return map_texts(
            search_texts,
            f"spans {_SPANS_TYPE}, masked string",
            prior_spans_col.cast(_SPANS_TYPE),
        )

    def find_learned_spans(block: pa.Table) -> Column:
        spans = apply_patterns(block, F.lit(None), with_mask=False)["spans"]
        return F.filter(spans, lambda span: span["is_learned"])

    row_bytes = F.octet_length("pattern") + _PATTERN_OVERHEAD_BYTES
    results, last_block = search_in_blocks(
        docs, patterns, row_bytes, block_bytes, find_learned_spans, result_col
    )
    return results.withColumn(
        result_col, apply_patterns(last_block, F.col(result_col), masks)
    )


def _candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs for the texts in the batch that may contain an identifier."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _with_overlaps(
    text: str, spans: list[Span]
) -> Iterator[tuple[Candidate, Span | None]]:
    """Yield each candidate in `text` with the first span it overlaps, or None. `spans` must be sorted."""
    span_index = 0
    for candidate in candidates(text):
        while span_index < len(spans) and spans[span_index].end <= candidate.start:
            span_index += 1
        overlaps = span_index < len(spans) and spans[span_index].start < candidate.end
        yield candidate, spans[span_index] if overlaps else None


def _extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        edges = {
            (
                pattern,
                text[candidate.start : candidate.end].lower(),
                candidate.kinds,
                seed and seed.kind,
            )
            for _, text in _candidate_texts(batch["text"])
            for candidate, seed in _with_overlaps(text, find_seed_spans(text))
            for pattern in candidate.patterns
        }
        yield pa.RecordBatch.from_struct_array(pa.array(list(edges), _EDGE))


def _extract_spans(
    texts: pa.Array, prior_spans: pa.Array, patterns: dict[str, tuple[float, str]]
) -> pa.Array:
    """Return the seed spans, plus the best prediction from `patterns` and `prior_spans` for each other candidate."""
    row_indices, all_spans = [], []
    for row, text in _candidate_texts(texts):
        seed_spans = find_seed_spans(text)
        learned_spans = []
        prior_by_start = defaultdict(list)
        for span in prior_spans[row].as_py() or ():
            prior_by_start[span["start"]].append((span["confidence"], span["kind"]))
        for candidate, overlapping_seed in (
            _with_overlaps(text, seed_spans) if patterns or prior_by_start else ()
        ):
            matches = filter(None, map(patterns.get, candidate.patterns))
            predictions = prior_by_start[candidate.start] + [
                match for match in matches if match[1] in candidate.kinds
            ]
            if predictions and not overlapping_seed:
                confidence, kind = max(predictions)
                learned_spans.append(
                    Span(candidate.start, candidate.end, kind, True, confidence)
                )
        all_spans += map(tuple, sort_spans(seed_spans + learned_spans))
        row_indices += [row] * (len(all_spans) - len(row_indices))
    return group_by_document(
        pa.array(all_spans, _SPAN), np.array(row_indices, np.int64), len(texts)
    )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the masked text for rows that have spans, and null for all other rows."""
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    masked = []
    for text, text_spans in zip(
        texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
    ):
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        masked.append("".join(parts) + text[cursor:])
    return pc.replace_with_mask(
        pa.nulls(len(texts), texts.type), has_spans, pa.array(masked, texts.type)
    )
