"""Parse and validate Latin-1 corpus CSV files.

Spark's CSV reader cannot number a file's records, validate each file against its own header or preserve a quoted
CRLF, and it reads a multiline file in a single task. Instead, a normal-sized file is read as one row and parsed
with column expressions, and a very large file is split across many tasks. Both paths use the same quoting rule:
a quote opens a field only at the start of the field, and only if a later quote closes it.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.arrays import string_array
from tagloom.plans.bounded import collect_bounded, arrow_to_dataframe
from tagloom.plans.joins import look_up
from tagloom.plans.running import running_totals
from tagloom.plans.storage import checkpoint, stored
from tagloom.sources.csv_files import (
    EMPTY_FILE,
    filter_input_files,
    file_id,
    escape_glob_paths,
    small_files_session,
    read_csv_files,
)
from tagloom.sources.csv_splits import split_records
from tagloom.sources.listing import listed_files
from tagloom.sources.tables import LABELLED, UNLABELLED

ENCODING = "ISO-8859-1"

# Expected layouts, mapping each CSV header to a string column of the landing table.
_DOCUMENT_FIELDS = {"Unique ID": "unique_id", "Type": "doc_type", "Text": "text"}
LAYOUTS = {
    LABELLED: _DOCUMENT_FIELDS | {f"Label {n}": f"label_{n}" for n in range(1, 13)},
    UNLABELLED: _DOCUMENT_FIELDS,
}
REJECTED = "rejected"

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# A field is an optional quoted section followed by anything up to a comma or line ending.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"

MAX_UNSPLIT_BYTES = 128 * 2**20
MAX_LARGE_FILES = 1_000_000

# Number of low bits in a row id reserved for the record number.
_RECORD_BITS = 31


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all files in a folder into validated records: (file_id, path, corpus, record_no, fields, reason, record).

    Every file, even an unreadable one, produces a header row with record_no 0. For a rejected file or record,
    `reason` holds the rejection reason and `record` the raw text; both are null for accepted rows.
    """
    with listed_files(spark, folder) as listing_df:
        skipped_df = checkpoint(
            _rejected_files(filter_input_files(listing_df)).repartition("path")
        )
    return _parse(read_csv_files(small_files_session(spark), folder)).unionByName(
        skipped_df
    )


def read_delivered_records(spark: SparkSession, delivered: pa.Table) -> DataFrame:
    """Parse files like `read_records`, given a bounded Arrow table of `filter_input_files` rows."""
    readable_paths = delivered["path"].filter(delivered["reason"].is_null()).to_pylist()
    skipped_df = _rejected_files(arrow_to_dataframe(spark, delivered.drop_null()))
    return _parse(read_csv_files(spark, escape_glob_paths(readable_paths))).unionByName(
        skipped_df
    )


def _rejected_files(delivered: DataFrame) -> DataFrame:
    return delivered.dropna(subset="reason").select(
        file_id(F.col("path")).alias("file_id"),
        "path",
        F.lit(REJECTED).alias("corpus"),
        F.lit(0).cast("bigint").alias("record_no"),
        F.lit(None).cast("array<string>").alias("fields"),
        "reason",
        F.lit(None).cast("string").alias("record"),
    )


def _parse(files_df: DataFrame) -> DataFrame:
    is_large = F.col("length") > MAX_UNSPLIT_BYTES
    large_files = collect_bounded(
        files_df.filter(is_large).select("path"),
        MAX_LARGE_FILES,
        "the list of large files",
    )
    records = _parse_whole_files(files_df.filter(~is_large))
    paths = large_files["path"].to_pylist()
    return (
        records.unionByName(_parse_large_files(files_df.sparkSession, paths))
        if paths
        else records
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    records = F.array_remove(
        F.regexp_extract_all(F.decode("content", ENCODING), F.lit(_RECORD)), ""
    )
    return _validate(
        files_df.select("path", records.alias("records"))
        .withColumn("header", _parse_header(F.get("records", 0)))
        .select(
            "path", "header", F.posexplode_outer("records").alias("record_no", "record")
        )
        .fillna({"record_no": 0})
    )


def _parse_large_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    record = F.regexp_replace(F.decode("record", ENCODING), r"\r\z", "")
    records = split_records(spark, paths).withColumn("record", record)
    # Headers are safe to broadcast: there is one per path, and the path count has already been checked.
    raw_headers_df = spark.createDataFrame(pa.table({"path": paths})).join(
        records.filter("record_no = 0"), "path", "left"
    )
    headers_df = raw_headers_df.select(
        "path", _parse_header(F.col("record")).alias("header")
    )
    numbered_df = raw_headers_df.fillna({"record_no": 0}).unionByName(
        records.filter("record_no > 0")
    )
    return _validate(numbered_df.join(F.broadcast(headers_df), "path"))


def _parse_header(record: Column) -> Column:
    """Return a struct of the corpus that matches a header and the header's column count."""
    fields, corpus = _fields(record), F.lit(REJECTED)
    for name, layout in LAYOUTS.items():
        corpus = F.when(fields == string_array(layout), name).otherwise(corpus)
    return F.struct(corpus.alias("corpus"), F.size(fields).alias("n_columns"))


def _validate(records: DataFrame) -> DataFrame:
    is_rejected = F.col("header.corpus") == REJECTED
    reason = (
        F.when(F.isnull("record"), EMPTY_FILE)
        .when(is_rejected, "unknown header")
        .when(F.size("fields") > F.col("header.n_columns"), "too many fields")
    )
    return (
        records.filter(~is_rejected | (F.col("record_no") == 0))
        .withColumn("fields", _fields(F.col("record")))
        .select(
            file_id(F.col("path")).alias("file_id"),
            "path",
            "header.corpus",
            F.col("record_no").cast("bigint"),
            "fields",
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("record")).alias("record"),
        )
    )


def select_accepted_documents(records: DataFrame, corpus: str) -> DataFrame:
    """Select the accepted records of one corpus in its declared layout, padding short records with nulls."""
    values = {
        name: F.get("fields", position)
        for position, name in enumerate(LAYOUTS[corpus].values())
    }
    return records.filter((F.col("corpus") == corpus) & _is_accepted()).select(
        _row_id().alias("row_id"),
        "file_id",
        "record_no",
        *[
            F.when(~value.isin(*NULL_MARKERS), value).alias(name)
            for name, value in values.items()
        ],
    )


def assign_sequential_row_ids(*corpora: DataFrame) -> list[DataFrame]:
    """Renumber `row_id` consecutively from 1 across the ingested corpora, ordered by corpus, file and record."""
    keys = [
        df.select("row_id", F.lit(i).alias("corpus"), "file_id", "record_no")
        for i, df in enumerate(corpora)
    ]
    union_df = reduce(DataFrame.union, keys).withColumn("series", F.lit(0))
    sort_cols = ["corpus", "file_id", "record_no"]
    numbered_df = running_totals(
        union_df, ["series"], list(map(F.col, sort_cols)), {"number": F.lit(1)}
    )
    id_map_df = stored(numbered_df.select("row_id", "number"))
    return [
        look_up(df, "row_id", id_map_df)
        .withColumn("row_id", F.col("number"))
        .drop("number")
        for df in corpora
    ]


def quarantine(records: DataFrame) -> DataFrame:
    """Return the rejected files (record_no 0) and records with their rejection reason and raw text."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_id", "path", "record_no", "reason", "record"
    )


def file_ledger(records: DataFrame) -> DataFrame:
    """Return each file's corpus and its counts of accepted and rejected records."""
    is_rejected = (F.col("record_no") > 0) & F.col("reason").isNotNull()
    return records.groupBy("file_id", "corpus").agg(
        F.count_if(_is_accepted()).alias("n_landed"),
        F.count_if(is_rejected).alias("n_rejected"),
    )


def build_landing_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build all ingestion output tables, keyed by table name."""
    return {
        "labelled_docs": select_accepted_documents(records, LABELLED),
        "unlabelled_docs": select_accepted_documents(records, UNLABELLED),
        "quarantine": quarantine(records),
        "file_ledger": file_ledger(records),
    }


def _is_accepted() -> Column:
    return (F.col("record_no") > 0) & F.col("reason").isNull()


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})")),
        unquote,
    )


def _row_id() -> Column:
    """Pack the file id and record number into a deterministic row id that increases within each file.

    If either value does not fit its bit field, add the record number to a negative hash of the file id instead.
    """
    file_no = F.col("file_id")
    record_no = F.col("record_no")
    can_pack = file_no.between(0, 2 ** (63 - _RECORD_BITS) - 1) & (
        record_no < 2**_RECORD_BITS
    )
    hashed_base = F.shiftrightunsigned(F.xxhash64(file_no), 2) + F.lit(-(2**63))
    return (
        F.when(can_pack, F.shiftleft(file_no, _RECORD_BITS)).otherwise(hashed_base)
        + record_no
    )
