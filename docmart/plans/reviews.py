"""Review moderation analytics: ratings, backlog, flags, texts, turnaround, audit sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.timeparts import MICROS_PER_HOUR, hours_between, micros_between, utc_timestamp
from docmart.plans.marts import DEFAULT_AS_OF
from docmart.plans.tables import merged_reviews
from docmart.sources.documents import distinct_deliveries, read_documents

DECIDED_STATUSES = ("approved", "rejected", "flagged")

# Waiting-time buckets of the moderation backlog, as (label, upper bound in hours), in order.
AGE_BUCKETS = (("<1d", 24), ("1-3d", 72), ("3-7d", 168))
OLDEST_BUCKET = ">=7d"
UNKNOWN_BUCKET = "unknown"


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: reviews, reviews rated 1 to 5, their mean rating, approvals."""
    r = merged_reviews(spark, source_dir).where(F.col("product_id").isNotNull())
    valid = F.col("rating").between(1, 5)
    return r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(valid).alias("rated_reviews"),
        F.avg(F.when(valid, F.col("rating"))).alias("avg_rating"),
        F.count_if(F.col("moderation_status") == "approved").alias("approved"),
    )


def moderation_backlog(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending reviews by how long they have waited at ``as_of``."""
    r = merged_reviews(spark, source_dir).where(F.col("moderation_status") == "pending")
    age = micros_between(F.col("submitted_at"), utc_timestamp(as_of))
    bucket = F.when(F.col("submitted_at").isNull(), F.lit(UNKNOWN_BUCKET))
    for label, hours in AGE_BUCKETS:
        bucket = bucket.when(age < F.lit(hours * MICROS_PER_HOUR), F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    return r.groupBy(bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("reviews"))


def flag_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews carrying each distinct flag, per moderation status."""
    r = merged_reviews(spark, source_dir)
    flags = r.select("moderation_status", F.explode(F.array_distinct("flags")).alias("flag"))
    return flags.where(F.col("flag").isNotNull()).groupBy("moderation_status", "flag").agg(
        F.count(F.lit(1)).alias("reviews"),
    )


def review_text_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per moderation status: reviews, reviews with text, mean and longest text in code points."""
    r = merged_reviews(spark, source_dir)
    chars = F.char_length("review_text")
    return r.groupBy("moderation_status").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_text").alias("with_text"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("int").alias("max_chars"),
    )


def moderation_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from a review's first delivery to its first delivered decision."""
    d = distinct_deliveries(read_documents(spark, source_dir, "review_docs")).where(F.col("review_id").isNotNull())
    decided = F.col("moderation_status").isin(*DECIDED_STATUSES)
    out = d.groupBy("review_id").agg(
        F.min_by("_extracted_at", "_seq").alias("first_seen_at"),
        F.min_by(F.struct(F.col("_extracted_at").alias("at"), F.col("moderation_status").alias("status")),
                 F.when(decided, F.col("_seq"))).alias("decision"),
    )
    return out.select(
        "review_id", "first_seen_at",
        F.col("decision.at").alias("decided_at"),
        F.col("decision.status").alias("decided_status"),
        hours_between(F.col("first_seen_at"), F.col("decision.at")).alias("hours"),
    )


def stratified_draw(key: str, fraction: float, seed: int) -> "F.Column":
    """An independent, reproducible coin per key: its hash with the seed, mapped to [0, 1)."""
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def review_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded one-percent sample of merged reviews, drawn independently within each status.

    Each review's draw depends only on its id and the seed, so the sample does not depend on
    partitioning and every stratum gets its own Bernoulli(fraction) draw.
    """
    r = merged_reviews(spark, source_dir)
    return r.where(stratified_draw("review_id", fraction, seed)).select("review_id", "moderation_status")
