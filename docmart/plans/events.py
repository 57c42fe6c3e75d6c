"""Event analytics over the merged event table (details stored as normalized JSON)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.plans.tables import merged_events


def event_path(details: Column) -> Column:
    """The page path an event mentions: the text of a JSON string, or the string member 'path' of
    a JSON object; otherwise NULL."""
    v = F.try_parse_json(details)
    kind = F.schema_of_variant(v)
    member = F.try_variant_get(v, "$.path", "variant")
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.startswith("OBJECT") & (F.schema_of_variant(member) == "STRING"),
              F.try_variant_get(member, "$", "string"))
    )


def event_referrer(details: Column) -> Column:
    """The page an event was reached from: the string member 'ref' of a JSON object; otherwise NULL."""
    v = F.try_parse_json(details)
    member = F.try_variant_get(v, "$.ref", "variant")
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & (F.schema_of_variant(member) == "STRING"),
                  F.try_variant_get(member, "$", "string"))


def event_type_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per UTC hour and event type, types taken as stored."""
    e = merged_events(spark, source_dir).where(F.col("timestamp").isNotNull())
    return e.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
    )


def top_event_paths(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k paths that events mention most, ties by path text."""
    e = merged_events(spark, source_dir).select(event_path(F.col("details")).alias("path"))
    counts = e.where(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("path")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("path"))))
    return ranked.select(F.col("rank").cast("int"), "path", "events")


def referrer_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic each referring page sends: events reached from it, the distinct pages they landed
    on, and the most common landing page (ties by path text) with its event count.

    Two aggregations, both with partial counts before their shuffle, so a referrer holding a large
    share of the events is summed map-side rather than gathered into one task."""
    e = merged_events(spark, source_dir).select(
        event_referrer(F.col("details")).alias("referrer"), event_path(F.col("details")).alias("path"))
    pairs = e.where(F.col("referrer").isNotNull()).groupBy("referrer", "path").agg(F.count(F.lit(1)).alias("n"))
    landed = F.when(F.col("path").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("path").alias("p")))
    per_ref = pairs.groupBy("referrer").agg(
        F.sum("n").alias("events"),
        F.count("path").alias("landing_pages"),
        F.min(landed).alias("top"),
    )
    return per_ref.select(
        "referrer", "events", "landing_pages",
        F.col("top.p").alias("top_landing_page"), (-F.col("top.neg_n")).alias("top_landing_events"),
    )


def event_dwell_ms(details: Column) -> Column:
    """Milliseconds spent on the page: the 'ms' member of a JSON object when it is a whole number
    that fits a bigint; otherwise NULL."""
    v = F.try_parse_json(details)
    member = F.try_variant_get(v, "$.ms", "variant")
    whole = F.schema_of_variant(member).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & whole, F.try_variant_get(member, "$", "bigint"))


def page_dwell_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page path that merged events mention: events, those carrying a dwell time, and the
    mean, smallest, largest and total dwell milliseconds (NULL when none carries one).

    One grouping by path with partial aggregates before the shuffle, so a page holding a large
    share of the events is summed map-side."""
    details = F.col("details")
    e = merged_events(spark, source_dir).select(event_path(details).alias("path"), event_dwell_ms(details).alias("ms"))
    return e.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("ms").alias("timed_events"),
        F.avg("ms").alias("avg_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.sum("ms").alias("total_ms"),
    )
