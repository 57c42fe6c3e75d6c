"""Cross-collection user views: a profile per user and users with no sessions.

The merged tables are combined as one union of narrow per-source rows and a single grouped
aggregate per user, so there is one shuffle and no join; partial aggregation absorbs heavy users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.columns import is_open_status
from docmart.plans.tables import merged_recommendations, merged_reviews, merged_sessions, merged_tickets


def _activity(spark: SparkSession, source_dir: str, with_recommendations: bool) -> DataFrame:
    zero = F.lit(0).cast("long")
    none_ts = F.lit(None).cast("timestamp")
    parts = [
        merged_sessions(spark, source_dir).select(
            "user_id", F.lit(1).cast("long").alias("sessions"), F.col("start_time").alias("last_session_start"),
            zero.alias("tickets"), zero.alias("open_tickets"), zero.alias("reviews"), F.lit(False).alias("has_rec")),
        merged_tickets(spark, source_dir).select(
            "user_id", zero.alias("sessions"), none_ts.alias("last_session_start"), F.lit(1).cast("long").alias("tickets"),
            F.coalesce(is_open_status(F.col("status")), F.lit(False)).cast("long").alias("open_tickets"),
            zero.alias("reviews"), F.lit(False).alias("has_rec")),
        merged_reviews(spark, source_dir).select(
            "user_id", zero.alias("sessions"), none_ts.alias("last_session_start"), zero.alias("tickets"),
            zero.alias("open_tickets"), F.lit(1).cast("long").alias("reviews"), F.lit(False).alias("has_rec")),
    ]
    if with_recommendations:
        parts.append(merged_recommendations(spark, source_dir).select(
            "user_id", zero.alias("sessions"), none_ts.alias("last_session_start"), zero.alias("tickets"),
            zero.alias("open_tickets"), zero.alias("reviews"), F.lit(True).alias("has_rec")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.max("last_session_start").alias("last_session_start"),
        F.sum("tickets").alias("tickets"),
        F.sum("open_tickets").alias("open_tickets"),
        F.sum("reviews").alias("reviews"),
        F.max("has_rec").alias("has_recommendation"),
    )


def user_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user seen in sessions, tickets, reviews or recommendations."""
    return _activity(spark, source_dir, with_recommendations=True)


def orphan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with tickets or reviews but no session."""
    a = _activity(spark, source_dir, with_recommendations=False)
    return a.where((F.col("sessions") == 0) & ((F.col("tickets") + F.col("reviews")) > 0)).select(
        "user_id", "tickets", "reviews",
    )
