"""Recommendation analytics: popularity, churn, history, stale overwrites, and their links to reviews.

``user_1``-style heavy users hold a large share of the deliveries, so every per-user step is a
partial aggregation or a chunked prefix scan, never a window over a whole user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.minhash import candidate_pairs
from docmart.operators.minhash import jaccard as set_jaccard
from docmart.operators.scans import prefix_max
from docmart.operators.versions import with_next_time, with_previous
from docmart.plans.load import open_warehouse
from docmart.plans.tables import merged_recommendations, merged_reviews
from docmart.session import materialize
from docmart.sources.documents import distinct_deliveries, read_documents


def recommendation_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery with a user."""
    d = read_documents(spark, source_dir, "recommendation_docs")
    return distinct_deliveries(d).where(F.col("user_id").isNotNull())


def product_set(products: Column) -> Column:
    """Distinct non-NULL products of a list; a NULL list is the empty set."""
    return F.array_distinct(F.filter(F.coalesce(products, F.array().cast("array<string>")), lambda p: p.isNotNull()))


def jaccard(a: Column, b: Column) -> Column:
    """|a and b| / |a or b| of two sets, 1 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def recommendation_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: users whose current list holds it, and its occurrences over all lists."""
    r = merged_recommendations(spark, source_dir)
    items = r.select("user_id", F.explode("recommended_products").alias("product_id")).where(
        F.col("product_id").isNotNull()
    )
    per_user = items.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("occurrences"),
    )


def recommendation_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: deliveries, and the mean Jaccard similarity of each list with the previous one."""
    d = recommendation_deliveries(spark, source_dir).select(
        "user_id", "_seq", "_extracted_at", product_set(F.col("recommended_products")).alias("items")
    )
    h = with_previous(d, "user_id", ["items"])
    sim = F.when(F.col("prev_seq").isNotNull(), jaccard(F.col("items"), F.col("prev_items")))
    return h.groupBy("user_id").agg(F.count(F.lit(1)).alias("versions"), F.avg(sim).alias("mean_jaccard"))


def recommendation_history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    d = recommendation_deliveries(spark, source_dir).select(
        "_seq", "user_id", "recommended_products", "last_updated", "_extracted_at"
    )
    h = with_next_time(d, "user_id", "valid_to")
    return h.select(
        "_seq", "user_id", "recommended_products", "last_updated",
        F.col("_extracted_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def recommendation_history(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Versioned history of each user's lists, valid from arrival until the next arrival; published."""
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"recommendation_history": recommendation_history_rows(spark, source_dir)})
    return wh.read("recommendation_history")


def stale_recommendation_overwrites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose last-arriving list is older than another list they received."""
    d = recommendation_deliveries(spark, source_dir)
    per_user = d.groupBy("user_id").agg(
        F.max_by(F.struct("_seq", "last_updated"), "_seq").alias("last"),
        F.max("last_updated").alias("newest_updated"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    stale = F.col("newest_updated").isNotNull() & (
        F.col("last.last_updated").isNull() | (F.col("last.last_updated") < F.col("newest_updated"))
    )
    return per_user.where(stale).select(
        "user_id", F.col("last._seq").alias("last_seq"), F.col("last.last_updated").alias("last_updated"),
        "newest_updated", "deliveries",
    )


def recommended_then_reviewed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of products recommended to the reviewer at or before the review was submitted.

    The earliest qualifying delivery is the earliest delivery of that (user, product) overall, so
    deliveries collapse to one first-seen time per pair before the join.
    """
    items = recommendation_deliveries(spark, source_dir).select(
        "user_id", "_extracted_at", F.explode("recommended_products").alias("product_id")
    ).where(F.col("product_id").isNotNull())
    first_seen = items.groupBy("user_id", "product_id").agg(F.min("_extracted_at").alias("first_recommended_at"))
    r = merged_reviews(spark, source_dir).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("submitted_at").isNotNull()
    ).select("review_id", "user_id", "product_id", "submitted_at")
    return r.join(first_seen, ["user_id", "product_id"]).where(
        F.col("first_recommended_at") <= F.col("submitted_at")
    ).select("review_id", "user_id", "product_id", "first_recommended_at")


def recommendation_as_of_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each merged review, the reviewer's latest delivered list at submission time (an as-of join).

    Reviews and deliveries go on one timeline per user; a chunked running maximum of delivery
    positions gives each review its match, which an equi-join on (user, position) then resolves.
    """
    d = materialize(recommendation_deliveries(spark, source_dir).select(
        "user_id", "_seq", "_extracted_at", "recommended_products"))
    r = materialize(merged_reviews(spark, source_dir).select("review_id", "user_id", "product_id", "submitted_at"))
    timeline = d.select(
        "user_id", F.col("_extracted_at").alias("t"), F.lit(0).alias("kind"), F.col("_seq").alias("seq"),
        F.lit(None).cast("string").alias("review_id"), F.lit(None).cast("string").alias("product_id"),
    ).unionByName(
        r.where(F.col("user_id").isNotNull() & F.col("submitted_at").isNotNull()).select(
            "user_id", F.col("submitted_at").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("seq"),
            "review_id", "product_id",
        )
    )
    scanned = prefix_max(timeline, ["user_id"], ["t", "kind"], F.col("seq"), F.date_trunc("hour", "t"), "rec_seq")
    matched = scanned.where(F.col("kind") == 1).select("review_id", "user_id", "product_id", "rec_seq")
    lists = d.select(F.col("user_id").alias("_u"), F.col("_seq").alias("_s"),
                     F.col("_extracted_at").alias("rec_extracted_at"), "recommended_products")
    resolved = matched.join(lists, (matched.user_id == lists._u) & (matched.rec_seq == lists._s), "left")
    contains = F.when(
        F.col("rec_seq").isNotNull(),
        F.coalesce(F.array_contains("recommended_products", F.col("product_id")), F.lit(False)),
    )
    answered = resolved.select("review_id", "rec_seq", "rec_extracted_at", contains.alias("product_recommended"))
    unmatched = r.where(F.col("user_id").isNull() | F.col("submitted_at").isNull()).select(
        "review_id", F.lit(None).cast("long").alias("rec_seq"), F.lit(None).cast("timestamp").alias("rec_extracted_at"),
        F.lit(None).cast("boolean").alias("product_recommended"),
    )
    return answered.unionByName(unmatched)


def similar_users_minhash(spark: SparkSession, source_dir: str, threshold: float = 0.5, bands: int = 20,
                          rows: int = 4, min_items: int = 3) -> DataFrame:
    """Pairs of users whose current recommendation sets have Jaccard similarity >= ``threshold``.

    Candidates come from MinHash banding (20 bands of 4 rows catch a pair at Jaccard 0.7 with
    probability 0.996 and one at 0.3 with 0.15); each candidate is then scored exactly on its two
    sets, so no pair is returned below the threshold and no all-pairs comparison is made.
    """
    r = merged_recommendations(spark, source_dir)
    sets = materialize(r.select("user_id", F.sort_array(product_set(F.col("recommended_products"))).alias("items")).where(
        F.size("items") >= min_items))
    # Users with equal sets are compared once, through the smallest of them, and paired up at the end.
    distinct = materialize(sets.groupBy("items").agg(F.min("user_id").alias("set_id")))
    members = materialize(sets.join(distinct, "items").select("user_id", "set_id"))
    a = distinct.select(F.col("set_id").alias("a"), F.col("items").alias("items_a"))
    b = distinct.select(F.col("set_id").alias("b"), F.col("items").alias("items_b"))
    similar = candidate_pairs(distinct, "set_id", "items", bands, rows).join(a, "a").join(b, "b").select(
        "a", "b", set_jaccard(F.col("items_a"), F.col("items_b")).alias("est_jaccard")).where(
        F.col("est_jaccard") >= threshold)
    left = members.select(F.col("set_id").alias("a"), F.col("user_id").alias("u"))
    right = members.select(F.col("set_id").alias("b"), F.col("user_id").alias("v"))
    across = similar.join(left, "a").join(right, "b").select(
        F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b"), "est_jaccard")
    within = left.join(right, F.col("a") == F.col("b")).where(F.col("u") < F.col("v")).select(
        F.col("u").alias("user_a"), F.col("v").alias("user_b"), F.lit(1.0).alias("est_jaccard"))
    return across.unionByName(within)
