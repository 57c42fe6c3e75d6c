"""Data-quality reports over the raw document exports.

Each report reads the exports as delivered (copies, NULL keys and all) and states a fact about
them: rule violations that would stop a load, keys delivered more than once, column profiles,
late deliveries, ingest volume per hour, and field-level change capture for sessions.
All five tables are covered in one union, so one report is one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.timeparts import MICROS_PER_HOUR, micros_between
from docmart.operators.validate import rule_counts
from docmart.operators.versions import with_previous
from docmart.schemas import ENTITIES
from docmart.session import prepare_session, source_path
from docmart.sources.documents import distinct_deliveries, read_documents

# Business time of a delivery, per export: when the fact it reports happened (first non-NULL).
BUSINESS_TIME = {
    "session_docs": ("end_time", "start_time"),
    "event_docs": ("timestamp",),
    "ticket_docs": ("updated_at",),
    "recommendation_docs": ("last_updated",),
    "review_docs": ("submitted_at",),
}


def business_time(docs_table: str) -> Column:
    return F.coalesce(*[F.col(c) for c in BUSINESS_TIME[docs_table]])

SESSION_FIELDS = ("user_id", "start_time", "end_time", "pages_visited", "device", "actions")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export and rule: deliveries with a NULL key, an over-long key, or an over-long short text."""
    parts = []
    for e in ENTITIES:
        d = distinct_deliveries(read_documents(spark, source_dir, e.docs_table))
        counts = rule_counts(d, e.key, e.short_text)
        stacked = counts.select(F.expr(
            "stack(3, 'null_key', null_key, 'long_key', long_key, 'long_value', long_value) AS (rule, violations)"
        ))
        parts.append(stacked.select(F.lit(e.docs_table).alias("table_name"), "rule", "violations"))
    return _union(parts)


def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys delivered in more than one distinct delivery."""
    parts = []
    for e in ENTITIES:
        d = distinct_deliveries(read_documents(spark, source_dir, e.docs_table).select("_seq", e.key))
        counts = d.where(F.col(e.key).isNotNull()).groupBy(e.key).agg(F.count(F.lit(1)).alias("deliveries"))
        parts.append(counts.where(F.col("deliveries") > 1).select(
            F.lit(e.docs_table).alias("table_name"), F.col(e.key).alias("key_value"), "deliveries"))
    return _union(parts)


PROFILED_TABLES = tuple(e.docs_table for e in ENTITIES) + ("export_lines",)


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Position, type and NULL count of every top-level column, with the table's row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields)
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        F.expr(f"stack({len(fields)}, {entries}) AS (column_name, position, data_type, null_count)"),
        F.col("_rows").alias("row_count"),
    ).select("table_name", "column_name", F.col("position").cast("int"), "data_type", "null_count", "row_count")


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the five exports and the staged JSON lines, types as stored in the files."""
    prepare_session(spark)
    return _union([profile_table(spark.read.parquet(source_path(source_dir, t)), t) for t in PROFILED_TABLES])


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export and extract day: deliveries, and those arriving over a day after their business time."""
    parts = []
    for e in ENTITIES:
        d = distinct_deliveries(read_documents(spark, source_dir, e.docs_table))
        lag = micros_between(business_time(e.docs_table), F.col("_extracted_at"))
        late = F.coalesce(lag > F.lit(24 * MICROS_PER_HOUR), F.lit(False))
        parts.append(d.groupBy(F.to_date("_extracted_at").alias("extract_date")).agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(late).alias("late"),
        ).select(F.lit(e.docs_table).alias("table_name"), "extract_date", "deliveries", "late"))
    return _union(parts)


def _per_delivery(spark: SparkSession, source_dir: str, e) -> DataFrame:
    """One row per delivery with how many copies of it arrived."""
    d = read_documents(spark, source_dir, e.docs_table).select("_seq", "_extracted_at", F.col(e.key).alias("key"))
    return d.groupBy("_seq").agg(
        F.count(F.lit(1)).alias("rows"), F.first("key").alias("key"), F.first("_extracted_at").alias("_extracted_at"),
    )


def ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export: rows, distinct deliveries, copies, distinct keys, deliveries without a key."""
    parts = []
    for e in ENTITIES:
        per = _per_delivery(spark, source_dir, e)
        totals = per.agg(
            F.sum("rows").alias("total_rows"), F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("key").alias("distinct_keys"),
            F.count_if(F.col("key").isNull()).alias("null_key_deliveries"),
        )
        parts.append(totals.select(
            F.lit(e.docs_table).alias("table_name"),
            F.coalesce("total_rows", F.lit(0)).alias("total_rows"), "deliveries",
            (F.coalesce("total_rows", F.lit(0)) - F.col("deliveries")).alias("copies"),
            "distinct_keys", "null_key_deliveries",
        ))
    return _union(parts)


def hourly_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export and extract hour: rows, deliveries, copies, and keys first seen in that hour."""
    parts = []
    for e in ENTITIES:
        per = _per_delivery(spark, source_dir, e)
        volume = per.groupBy("_extracted_at").agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("deliveries"),
        )
        first = per.where(F.col("key").isNotNull()).groupBy("key").agg(
            F.min_by("_extracted_at", "_seq").alias("_extracted_at")
        ).groupBy("_extracted_at").agg(F.count(F.lit(1)).alias("new_keys"))
        parts.append(volume.join(first, "_extracted_at", "left").select(
            F.lit(e.docs_table).alias("table_name"), F.col("_extracted_at").alias("extracted_at"),
            "rows", "deliveries", (F.col("rows") - F.col("deliveries")).alias("copies"),
            F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
        ))
    return _union(parts)


def session_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which fields each later delivery of a session changed compared with the delivery before it."""
    d = distinct_deliveries(read_documents(spark, source_dir, "session_docs")).where(F.col("session_id").isNotNull())
    h = with_previous(d.select("session_id", "_seq", "_extracted_at", *SESSION_FIELDS), "session_id", SESSION_FIELDS)
    changed: list[Column] = [
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in SESSION_FIELDS
    ]
    names = F.filter(F.array(*changed), lambda x: x.isNotNull())
    return h.where(F.col("prev_seq").isNotNull()).select(
        "session_id", "_seq", F.explode(names).alias("column_name"),
    )



# List-valued fields of the exports, per export.
LIST_FIELDS = {
    "session_docs": ("pages_visited", "actions"),
    "recommendation_docs": ("recommended_products",),
    "review_docs": ("flags",),
}


def list_counts(docs: DataFrame, column: str) -> DataFrame:
    """One row for one list column: deliveries, NULL lists, empty lists, lists holding a NULL,
    lists repeating a non-NULL value, and the mean length of the non-NULL lists."""
    a = F.col(column)
    present = F.array_compact(a)
    return docs.agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(a.isNull()).alias("null_lists"),
        F.count_if(F.size(a) == 0).alias("empty_lists"),
        F.count_if(F.exists(a, lambda x: x.isNull())).alias("with_null_elements"),
        F.count_if(F.size(F.array_distinct(present)) < F.size(present)).alias("with_repeats"),
        F.avg(F.when(a.isNotNull(), F.size(a))).alias("avg_length"),
    ).select(F.lit(column).alias("column_name"), "*")


def list_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape of every list field per export, counted once per delivery: NULL, empty, holding
    NULLs, repeating values. These cases are distinct in the stored tables (a NULL list is not an
    empty one), so a change in their mix is worth watching before a load."""
    parts = []
    for table, columns in LIST_FIELDS.items():
        d = distinct_deliveries(read_documents(spark, source_dir, table).select("_seq", *columns))
        for c in columns:
            parts.append(list_counts(d, c).select(F.lit(table).alias("table_name"), "*"))
    return _union(parts)
