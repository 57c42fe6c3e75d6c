"""Cleaning: drop stale rows, repair missing values, and record the run in the transform log.

Stale rows: a row is dropped exactly when another row has the same non-NULL key and a strictly
later timestamp, so ties for the latest, NULL timestamps and NULL keys all survive. Expressed as a
per-key maximum (partially aggregated, one row per key) joined back to the rows; adaptive
execution splits a hot key's rows across tasks, which a window over the key could not do.

Repairs come after the drop, so an imputed start never decides which rows are stale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans.load import open_warehouse, stored_schema
from docmart.schemas import TRANSFORM_LOG_SCHEMA
from docmart.session import materialize
from docmart.sources.documents import distinct_deliveries, read_documents
from docmart.sources.warehouse import Warehouse

CLEANED_STATUS = "CLEANED"


def empty_text_list():
    return F.array().cast("array<string>")


def drop_stale(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """Keep rows whose key is NULL, whose ``ts`` is NULL, or whose ``ts`` is the key's latest.

    ``rows`` feeds both the per-key maximum and the join, so it is materialized once."""
    rows = materialize(rows)
    latest = (
        rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key).agg(F.max(ts).alias("_latest"))
    )
    kept = rows.join(latest, on=key, how="left").where(
        F.col("_latest").isNull() | F.col(ts).isNull() | (F.col(ts) >= F.col("_latest"))
    )
    return kept.select(*rows.columns)


def repair_sessions(rows: DataFrame) -> DataFrame:
    """NULL start with a known end -> end minus one hour; NULL page and action lists -> empty."""
    fixes = {
        "start_time": F.coalesce(F.col("start_time"), F.col("end_time") - F.expr("INTERVAL 1 HOUR")),
        "pages_visited": F.coalesce(F.col("pages_visited"), empty_text_list()),
        "actions": F.coalesce(F.col("actions"), empty_text_list()),
    }
    return rows.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in rows.columns])


SESSION_COLUMNS = ["_seq", "session_id", "user_id", "start_time", "end_time", "pages_visited", "device", "actions"]
RECOMMENDATION_COLUMNS = ["_seq", "user_id", "recommended_products", "last_updated"]


def clean_session_rows(docs: DataFrame) -> DataFrame:
    """Unmerged session deliveries, one per ``_seq``, stale ones dropped and the rest repaired."""
    rows = distinct_deliveries(docs).select(*SESSION_COLUMNS)
    return repair_sessions(drop_stale(rows, "session_id", "start_time"))


def dedup_recommendation_rows(docs: DataFrame) -> DataFrame:
    """Unmerged recommendation deliveries, one per ``_seq``, keeping each user's latest by last_updated."""
    rows = distinct_deliveries(docs).select(*RECOMMENDATION_COLUMNS)
    return drop_stale(rows, "user_id", "last_updated")


def run_time() -> dt.datetime:
    """One clock reading per run, as UTC wall time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def log_rows(spark: SparkSession, previous_log: DataFrame | None, counts: list[tuple[str, int]],
             executed_at: dt.datetime) -> DataFrame:
    """Audit rows for one run: ids continue after the largest logged id."""
    start = 0
    if previous_log is not None:
        start = previous_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    rows = [(start + i + 1, name, int(n), CLEANED_STATUS, executed_at) for i, (name, n) in enumerate(counts)]
    return spark.createDataFrame(rows, TRANSFORM_LOG_SCHEMA)


def publish_cleaned(wh: Warehouse, cleaned: dict[str, DataFrame], executed_at: dt.datetime | None = None,
                    stored_as: Mapping[str, str] | None = None) -> DataFrame:
    """Stage cleaned tables, count them, stage the extended log, then publish all at once.

    ``cleaned`` is ordered: its order is the order of the audit rows, which carry its names. A name
    in ``stored_as`` is published under another one. Returns the new audit rows.
    A failure anywhere publishes nothing and logs nothing.
    """
    spark = wh.spark
    executed_at = executed_at or run_time()
    names = {name: (stored_as or {}).get(name, name) for name in cleaned}
    staged = wh.stage({names[name]: rows for name, rows in cleaned.items()})
    counts = [(name, spark.read.parquet(staged[names[name]]).count()) for name in cleaned]
    previous = wh.read("transform_log", TRANSFORM_LOG_SCHEMA)
    new_rows = log_rows(spark, previous, counts, executed_at)
    staged.update(wh.stage({"transform_log": previous.unionByName(new_rows).coalesce(1)}))
    wh.commit(staged)
    return new_rows


def clean_sessions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean unmerged session deliveries and publish the cleaned table; returns it."""
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"cleaned_sessions": clean_session_rows(read_documents(spark, source_dir, "session_docs"))})
    return wh.read("cleaned_sessions")


def dedup_recommendations(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Deduplicate unmerged recommendation deliveries and publish the result; returns it."""
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"deduplicated_recommendations":
                dedup_recommendation_rows(read_documents(spark, source_dir, "recommendation_docs"))})
    return wh.read("deduplicated_recommendations")


def clean_tables(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean sessions, deduplicate recommendations, append one audit row per table; returns the rows.

    The cleaned deliveries are unmerged, so they get tables of their own and the merged tables stay."""
    wh = open_warehouse(spark, warehouse_root)
    cleaned = {
        "user_sessions": clean_session_rows(read_documents(spark, source_dir, "session_docs")),
        "user_recommendations": dedup_recommendation_rows(read_documents(spark, source_dir, "recommendation_docs")),
    }
    return publish_cleaned(wh, cleaned, stored_as={
        "user_sessions": "cleaned_sessions", "user_recommendations": "deduplicated_recommendations"})


def clean_stored_tables(wh: Warehouse) -> DataFrame:
    """Repair the merged sessions in place of the stored ones and log both tables; returns the audit
    rows. Merged tables have unique keys, so there is nothing stale to drop. Merge positions are
    kept, so loading goes on from the repaired rows."""
    return publish_cleaned(wh, {
        "user_sessions": repair_sessions(wh.read("user_sessions", stored_schema("user_sessions"))),
        "user_recommendations": wh.read("user_recommendations", stored_schema("user_recommendations")),
    })
