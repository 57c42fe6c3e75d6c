"""Reading the document exports.

Each collection export is a Parquet table with an explicit schema, so a scan never infers types
and column pruning reaches the files: a job that needs two fields reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.schemas import DOC_SCHEMAS, EXPORT_LINES_SCHEMA
from docmart.session import prepare_session, source_path
from docmart.sources.warehouse import path_exists


def read_documents(spark: SparkSession, source_dir: str, docs_table: str) -> DataFrame:
    """All rows of one collection export, copies included, with no filter or projection.

    Fields missing from the files read as NULL of their declared type."""
    prepare_session(spark)
    return spark.read.schema(DOC_SCHEMAS[docs_table]).parquet(source_path(source_dir, docs_table))


def read_present_documents(spark: SparkSession, source_dir: str, docs_table: str) -> DataFrame:
    """Like ``read_documents``, but an absent export is an empty typed frame, so merging it
    changes nothing."""
    if not path_exists(spark, source_path(source_dir, docs_table)):
        return empty_documents(spark, docs_table)
    return read_documents(spark, source_dir, docs_table)


def read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged snapshot of raw JSON lines."""
    prepare_session(spark)
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(source_path(source_dir, "export_lines"))


def distinct_deliveries(docs: DataFrame) -> DataFrame:
    """One row per delivery: rows equal in ``_seq`` are exact copies, so any one of them stands."""
    return docs.dropDuplicates(["_seq"])


def empty_documents(spark: SparkSession, docs_table: str) -> DataFrame:
    """A typed, empty export: an absent collection merges as no change."""
    return spark.createDataFrame([], DOC_SCHEMAS[docs_table])
