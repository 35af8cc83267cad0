"""Run corpus pipeline stages, checkpointing to one folder with a manifest so that interrupted runs can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources import files
from tagloom.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], out: OutputFolder, inputs: str
) -> DataFrame:
    """Run `docs` through the named stages, writing each result to `out` and reading it back.

    After the table <number>_<name> is written, a JSON line is added to the manifest with the completed stages, their
    `inputs` and the row count. A rerun resumes after the last stage that has both a manifest entry and a table, so
    earlier tables can be deleted. Raises ValueError if the manifest records different inputs or stages.
    """
    spark = out.spark
    tables = [f"{number}_{name}" for number, (name, _) in enumerate(stages, 1)]
    lineages = [
        {"stages": tables[:number], "inputs": inputs}
        for number in range(1, len(tables) + 1)
    ]
    n_completed = max(
        (
            number
            for number, lineage in enumerate(lineages, 1)
            if _is_finished(out, lineage)
        ),
        default=0,
    )
    if n_completed:
        logger.info("resuming after %s", tables[n_completed - 1])
        docs = spark.read.parquet(out.table_path(tables[n_completed - 1]))
    for table, (_, stage), lineage in list(zip(tables, stages, lineages))[n_completed:]:
        docs = out.write(table, stage(docs))
        files.write_text(
            spark,
            _manifest_entry_path(out, table),
            json.dumps(lineage | {"n_rows": docs.count()}) + "\n",
        )
    return docs


def table_versions(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten. Reads only metadata."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    n_files, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files} files, digest {digest}"


def _manifest_entry_path(out: OutputFolder, table: str) -> str:
    return out.path(f"manifest/{table}.json")


def _is_finished(out: OutputFolder, lineage: dict) -> bool:
    table = lineage["stages"][-1]
    path = _manifest_entry_path(out, lineage["stages"][-1])
    line = files.read_text(out.spark, path) if files.exists(out.spark, path) else ""
    if not line.endswith("\n"):
        return False
    if any(json.loads(line)[key] != value for key, value in lineage.items()):
        raise ValueError(
            f"{out.root} holds a run on other inputs or stages; name a new folder"
        )
    return files.exists(out.spark, f"{out.table_path(table)}/_SUCCESS")
