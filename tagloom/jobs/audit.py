"""Jobs that ingest raw CSV files and run data quality checks on the corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.labels import label_columns, label_list
from tagloom.operators import audit
from tagloom.plans.parallel import repartition_small_scan
from tagloom.plans.storage import checkpoint, new_temp_path
from tagloom.sources import corpus_csv
from tagloom.sources.csv_files import write_csv_files
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import LABELLED, UNLABELLED, Tables

PREVIEW_ROWS = 3


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a folder of corpus CSV files and load their records into landing tables.

    Writes labelled_docs, unlabelled_docs, quarantine and file_ledger, and returns the accepted records.
    The job is idempotent: row ids depend only on file and position, and a rerun overwrites the tables.
    """
    records = checkpoint(corpus_csv.read_records(spark, data_dir))
    output_tables = OutputFolder(spark, out_dir, "ingest").write_all(
        **corpus_csv.build_landing_tables(records)
    )

    def get_accepted_records(corpus: str) -> DataFrame:
        docs = output_tables[f"{corpus}_docs"].withColumn("corpus", F.lit(corpus))
        labels = label_list(label_columns(docs.columns)).alias("labels")
        return docs.select(
            "file_id", "record_no", "corpus", "unique_id", "doc_type", "text", labels
        )

    return get_accepted_records(LABELLED).unionByName(get_accepted_records(UNLABELLED))


def ingest_corpus_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the files in csv_exports to a staging folder and ingest them with `ingest_csv_folder`."""
    staging_dir = f"{new_temp_path(spark, 'unpacked')}/files"
    write_csv_files(
        repartition_small_scan(Tables(spark, data_dir).read("csv_exports"), "file_id"),
        staging_dir,
    )
    return ingest_csv_folder(spark, staging_dir, out_dir)


def audit_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit both corpora for size, document types, duplicate ids and id overlap. Writes the audit and a preview."""
    tables = Tables(spark, data_dir)
    output_tables = OutputFolder(spark, out_dir, "audit").write_all(
        audit=audit.corpus_audit(tables.corpora),
        preview=tables.labelled.orderBy("row_id").limit(PREVIEW_ROWS),
    )
    return output_tables["audit"]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls per column of the labelled corpus and flag the label columns that can be dropped."""
    corpus = Tables(spark, data_dir).labelled
    return audit.null_profile(corpus, corpus.drop("row_id").columns)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in each corpus with their distinct text counts."""
    return audit.duplicate_ids(Tables(spark, data_dir).corpora)


def overlap_text_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data leakage by comparing the texts of ids present in both corpora."""
    return audit.shared_id_texts(Tables(spark, data_dir).corpora)


def html_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of labelled documents that contain HTML, with one example."""
    return audit.html_prevalence(Tables(spark, data_dir).labelled)
