"""The append-only experiment log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.operators.evaluation import METRIC_DECIMALS, METRICS
from tagloom.sources import files
from tagloom.sources.tables import SCHEMAS


def now_utc() -> Column:
    """Return the current UTC time as timestamp_ntz, matching how the tables store timestamps."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())


class ExperimentLog:
    """An append-only Parquet table with the study_log schema. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(SCHEMAS["study_log"])

    def exists(self) -> bool:
        """Return whether anything has been written to the log."""
        return any(
            name.endswith(".parquet")
            for name in files.list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if nothing has been logged yet."""
        if not self.exists():
            return self.spark.range(0).to(self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def next_id(self, id_col: str) -> int:
        """Return the maximum entry_id or study_id plus one, or 1 if the log is empty."""
        max_id = self.read().agg(F.max(id_col)).first()[0]
        return 1 if max_id is None else max_id + 1

    def append_entries(self, entries_df: DataFrame) -> None:
        """Append fully populated entries unchanged."""
        entries_df.to(self.schema).write.mode("append").parquet(self.path)

    def append_results(self, results_df: DataFrame, study_id: int) -> None:
        """Append a study's results (exp_no, description, change_note and metrics), rounding the metrics."""
        entry_id = F.row_number().over(Window.orderBy("exp_no")).cast("bigint") + (
            self.next_id("entry_id") - 1
        )
        rounded = {metric: F.bround(metric, METRIC_DECIMALS) for metric in METRICS}
        self.append_entries(
            results_df.withColumns(
                {
                    "entry_id": entry_id,
                    "study_id": F.lit(study_id),
                    "logged_at": now_utc(),
                    **rounded,
                }
            )
        )
