"""Parse CSV files that are too large for one task into records, with support for quoted line breaks.

A task cannot tell whether its split starts inside quotes. The first pass therefore summarises each split for both
cases, the driver chains these small summaries in file order, and the second pass extracts records within each split.
Only records that span split or batch boundaries are shuffled. Both passes are vectorised over batches of lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.bounded import collect_bounded
from tagloom.plans.storage import stored
from tagloom.sources import files
from tagloom.sources.csv_files import escape_glob_paths

MAX_SPLITS = 2_000_000

# A quote opens a field only at the field's start, and only an odd-length run of quotes can close it.
_QUOTED = r'(?:[^"]|"")*'
_PLAIN_AND_COMMA = r'(?:[^",][^,]*)?,'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED}")?{_PLAIN_AND_COMMA})*"'
# Patterns matching a line that ends inside quotes, given that it starts outside or inside quotes respectively.
_ENDS_QUOTED = (
    f"^{_UP_TO_OPENING_QUOTE}{_QUOTED}$",
    f'^(?:{_QUOTED}"{_PLAIN_AND_COMMA}{_UP_TO_OPENING_QUOTE})?{_QUOTED}$',
)
_ODD_QUOTE_RUN = r'(?:^|[^"])"(?:"")*(?:[^"]|$)'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_SUMMARY_SCHEMA = (
    "path string, start bigint, last_odd_line bigint, ends_quoted array<boolean>, n_records array<bigint>, "
    "n_records_if_last array<bigint>"
)
_FRAGMENT_SCHEMA = "path string, start bigint, line_no bigint, record_no bigint, is_whole boolean, piece binary"


def split_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return (path, record_no, record) rows of raw bytes without the trailing line feed. The header is record 0."""
    # Spark's line reader strips the byte order mark (BOM), but this parser treats it as part of the first field.
    bom_paths = [
        path
        for path in paths
        if files.read_bytes(spark, path, len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK
    ]
    lines_df = spark.read.text(escape_glob_paths(paths), lineSep="\n").select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    summaries_df = lines_df.mapInArrow(
        lambda batches: _summarise_splits(_group_by_split(batches, bom_paths)),
        _SUMMARY_SCHEMA,
    )
    split_states = spark.sparkContext.broadcast(
        _resolve_split_states(
            collect_bounded(summaries_df, MAX_SPLITS, "the list of splits")
        )
    )
    fragments_df = stored(
        lines_df.mapInArrow(
            lambda batches: _extract_record_fragments(
                _group_by_split(batches, bom_paths), split_states.value
            ),
            _FRAGMENT_SCHEMA,
        )
    )

    fragment = F.struct(
        "start", "line_no", F.col("piece").cast("string").alias("piece")
    )
    sorted_fragments = F.sort_array(F.collect_list(fragment))["piece"]
    partial_df = fragments_df.filter(~F.col("is_whole"))
    merged_df = partial_df.groupBy("path", "record_no").agg(
        F.array_join(sorted_fragments, "\n").cast("binary")
    )
    return (
        fragments_df.filter("is_whole")
        .select("path", "record_no", F.col("piece").alias("record"))
        .union(merged_df)
    )


class _LineBatch:
    """Consecutive lines of a split, numbered from `first_line_no`, and their quote state transitions."""

    def __init__(self, values: pa.Array, first_line_no: int):
        self.values, self.first = values, first_line_no
        self.is_filled = ~np.asarray(
            pc.is_in(values, pa.array([b"", b"\r"], values.type))
        )
        self._ends_quoted = np.stack(
            [pc.match_substring_regex(values, pattern) for pattern in _ENDS_QUOTED]
        )

    def quoting(self, starts_quoted: bool, closing_line: int = -1) -> np.ndarray:
        """Return the quote state before each line and after the last one. `closing_line` always ends outside quotes."""
        indices = np.arange(len(self.values))
        from_outside, from_inside = self._ends_quoted & (
            self.first + indices != closing_line
        )
        # Each line preserves, toggles or resets the state, so only the toggles since the last reset matter.
        toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, indices, -1)
        )
        return np.append(
            starts_quoted,
            np.append(from_outside ^ toggle_parity, starts_quoted)[last_reset]
            ^ toggle_parity,
        )


def _group_by_split(
    batches: Iterable[pa.RecordBatch], bom_paths: list[str]
) -> Iterator[tuple[str, int, Iterator[_LineBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Array]]:
        paths, starts, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        for first, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            yield paths[first].as_py(), starts[first].as_py(), lines[first:end]

    def to_line_batches(
        split_chunks: Iterable[tuple[str, int, pa.Array]],
    ) -> Iterator[_LineBatch]:
        n_lines = 0
        for path, start, lines in split_chunks:
            if n_lines == start == 0 and path in bom_paths:
                lines = pa.concat_arrays(
                    [
                        pa.array([_BYTE_ORDER_MARK + lines[0].as_py()], lines.type),
                        lines[1:],
                    ]
                )
            yield _LineBatch(lines, n_lines)
            n_lines += len(lines)

    chunks = (
        chunk for batch in batches if len(batch) for chunk in slice_by_split(batch)
    )
    for (path, start), split_chunks in groupby(chunks, itemgetter(0, 1)):
        yield path, start, to_line_batches(split_chunks)


def _summarise_splits(
    splits: Iterable[tuple[str, int, Iterator[_LineBatch]]],
) -> Iterator[pa.RecordBatch]:
    """Compute each split's final quote state and number of record starts, for both initial quote states.

    A quote that is never closed is treated as literal text. `n_records_if_last` applies to the split containing
    the file's last odd-length run of quotes, whose line therefore always ends its record.
    """
    for path, start, batches in splits:
        is_quoted, last_odd_line = np.array([False, True]), -1
        n_records, n_records_if_last = np.zeros((2, 2), np.int64)
        for lines in batches:
            quote_states = np.stack(
                [lines.quoting(starts_quoted) for starts_quoted in is_quoted]
            )
            is_record_start = lines.is_filled & ~quote_states[:, :-1]
            if (
                odd_line_end := np.flatnonzero(
                    pc.match_substring_regex(lines.values, _ODD_QUOTE_RUN)
                ).max(initial=-1)
                + 1
            ):
                n_records_if_last = n_records + is_record_start[:, :odd_line_end].sum(
                    axis=1
                )
                last_odd_line = lines.first + odd_line_end - 1
            n_records_if_last = n_records_if_last + lines.is_filled[odd_line_end:].sum()
            n_records, is_quoted = (
                n_records + is_record_start.sum(axis=1),
                quote_states[:, -1],
            )
        summary = (
            path,
            start,
            last_odd_line,
            is_quoted.tolist(),
            n_records,
            n_records_if_last,
        )
        yield _to_record_batch([[value] for value in summary], _SUMMARY_SCHEMA)


def _resolve_split_states(
    summaries: pa.Table,
) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """Map each split to its initial quote state, its record offset and the line that must end a record (-1 if none)."""
    split_states = {}
    sorted_splits = summaries.sort_by(
        [("path", "ascending"), ("start", "ascending")]
    ).to_pylist()
    last_odd_splits = {
        split["path"]: split for split in sorted_splits if split["last_odd_line"] >= 0
    }
    for path, splits in groupby(sorted_splits, itemgetter("path")):
        is_quoted, n_records = False, 0
        for split in splits:
            is_last_odd = split is last_odd_splits.get(path)
            split_states[path, split["start"]] = (
                is_quoted,
                n_records,
                split["last_odd_line"] if is_last_odd else -1,
            )
            n_records += split["n_records_if_last" if is_last_odd else "n_records"][
                is_quoted
            ]
            is_quoted = split["ends_quoted"][is_quoted] and not is_last_odd
    return split_states


def _extract_record_fragments(
    splits: Iterable[tuple[str, int, Iterator[_LineBatch]]], split_states: dict
) -> Iterator[pa.RecordBatch]:
    for path, start, batches in splits:
        is_quoted, n_records, closing_line = split_states[path, start]
        for lines in batches:
            quote_states = lines.quoting(is_quoted, closing_line)
            record_nos = n_records - 1 + np.cumsum(lines.is_filled & ~quote_states[:-1])
            line_indices = np.flatnonzero(lines.is_filled | quote_states[:-1])
            offsets = np.append(
                np.flatnonzero(np.diff(record_nos[line_indices], prepend=-1)),
                len(line_indices),
            )
            first_lines = line_indices[offsets[:-1]]
            last_lines = line_indices[offsets[1:] - 1]
            record_lines = pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                lines.values.take(line_indices).cast(pa.binary()),
            )
            position_cols = [
                pa.repeat(path, len(first_lines)),
                pa.repeat(start, len(first_lines)),
                lines.first + first_lines,
            ]
            is_complete = ~quote_states[first_lines] & ~quote_states[last_lines + 1]
            yield _to_record_batch(
                [
                    *position_cols,
                    record_nos[first_lines],
                    is_complete,
                    pc.binary_join(record_lines, b"\n"),
                ],
                _FRAGMENT_SCHEMA,
            )
            is_quoted = quote_states[-1]
            n_records = record_nos[-1] + 1


def _to_record_batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.record_batch(columns, [field.split()[0] for field in schema.split(",")])
