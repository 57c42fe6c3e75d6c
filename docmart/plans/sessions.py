"""Analytics over the merged session table.

Every job starts from ``merged_sessions`` (the table the session upsert builds) and is one
declarative plan: partial aggregations before each shuffle, no Python in the row path, and no
window that would hold a whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.columns import contains_exact, device_label_of_row
from docmart.functions.timeparts import minutes_between
from docmart.operators.scans import prefix_max, prefix_sums_by_time
from docmart.plans.load import open_warehouse
from docmart.plans.tables import merged_sessions
from docmart.schemas import TABLE_SCHEMAS
from docmart.session import materialize

SEARCH_PREFIX = "/search?q="


def _timed(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("minutes", minutes_between(F.col("start_time"), F.col("end_time")))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions and distinct users per UTC day of session start."""
    s = merged_sessions(spark, source_dir).where(F.col("start_time").isNotNull())
    return s.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("active_users"),
    )


def approx_daily_users(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day by HyperLogLog++ sketches: fixed memory per day, mergeable across tasks."""
    s = merged_sessions(spark, source_dir).where(F.col("start_time").isNotNull())
    return s.groupBy(F.to_date("start_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
    )


def session_duration_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session counts and duration statistics (minutes) per device label."""
    s = _timed(merged_sessions(spark, source_dir))
    return s.groupBy(device_label_of_row().alias("device")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("minutes").alias("timed_sessions"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def approx_duration_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of session minutes per device label (Greenwald-Khanna summaries)."""
    s = _timed(merged_sessions(spark, source_dir)).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy(device_label_of_row().alias("device")).agg(q.alias("q")).select(
        "device", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device label: sessions reaching the cart, the checkout and a purchase."""
    s = merged_sessions(spark, source_dir)
    purchase = contains_exact(F.col("actions"), "purchase")
    return s.groupBy(device_label_of_row().alias("device")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(contains_exact(F.col("pages_visited"), "/cart")).alias("with_cart"),
        F.count_if(contains_exact(F.col("pages_visited"), "/checkout")).alias("with_checkout"),
        F.count_if(purchase).alias("with_purchase"),
    ).withColumn("purchase_rate", F.col("with_purchase") / F.col("sessions"))


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start day: sessions that reached the cart and those of them without a purchase."""
    s = merged_sessions(spark, source_dir).where(F.col("start_time").isNotNull())
    cart = contains_exact(F.col("pages_visited"), "/cart")
    purchase = contains_exact(F.col("actions"), "purchase")
    out = s.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_if(cart).alias("cart_sessions"), F.count_if(cart & ~purchase).alias("abandoned"),
    ).where(F.col("cart_sessions") > 0)
    return out.withColumn("abandon_rate", F.col("abandoned") / F.col("cart_sessions"))


def page_visits(sessions: DataFrame) -> DataFrame:
    """One row per page element of every session, NULL elements included."""
    return sessions.select("user_id", F.explode("pages_visited").alias("page"))


def page_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each user visited each page, repeats counting."""
    return page_visits(merged_sessions(spark, source_dir)).groupBy("user_id", "page").agg(
        F.count(F.lit(1)).alias("visits"),
    )


def approx_top_pages(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most visited pages with their visit counts.

    Counts are exact: map-side partial counts make this a single pass over the sessions with one
    shuffle of per-task page totals, and an exact count is within any error bound. Ties go to the
    smaller page text.
    """
    visits = page_visits(merged_sessions(spark, source_dir)).where(F.col("page").isNotNull())
    counts = visits.groupBy("page").agg(F.count(F.lit(1)).alias("approx_visits"))
    return counts.orderBy(F.desc("approx_visits"), F.asc("page")).limit(k)


def page_pairs(sessions: DataFrame) -> DataFrame:
    """Every pair of neighbouring page elements of every session list, pairs with a NULL skipped."""
    pages = F.col("pages_visited")
    pairs = F.arrays_zip(pages.alias("a"), F.slice(pages, 2, F.greatest(F.size(pages), F.lit(1))).alias("b"))
    return (
        sessions.where(F.size(pages) > 1)
        .select(F.explode(pairs).alias("p"))
        .select(F.col("p.a").alias("from_page"), F.col("p.b").alias("to_page"))
        .where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    )


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of page-to-page moves within merged sessions, self-moves included."""
    return page_pairs(merged_sessions(spark, source_dir)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
    )


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-site search terms from '/search?q=' pages: text up to the first '&', undecoded."""
    visits = page_visits(merged_sessions(spark, source_dir))
    term = F.substring_index(F.substring(F.col("page"), len(SEARCH_PREFIX) + 1, 1 << 30), "&", 1)
    return (
        visits.where(F.col("page").startswith(SEARCH_PREFIX))
        .select(term.alias("term")).where(F.col("term") != "")
        .groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    )


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts (Monday weeks, by first session) and how many come back each later week.

    Sessions collapse to the set of active weeks per user first; that set is bounded by the time
    span, so even the heaviest user is one short row.
    """
    s = merged_sessions(spark, source_dir).where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    weeks = s.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.to_date(F.date_trunc("week", "start_time")))).alias("weeks")
    )
    active = weeks.select(F.col("weeks")[0].alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    sizes = Window.partitionBy("cohort_week")
    return counts.select(
        "cohort_week", offset.alias("week_offset"), "users",
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(sizes).alias("cohort_size"),
    )


def merge_overlapping_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, join sessions that overlap or follow within ``gap_minutes`` into visits.

    A session opens a new visit when its start is more than the gap after the largest end of all
    earlier sessions of the user. Both running maxima use the chunked prefix scan, so a heavy user
    is spread over many tasks.
    """
    s = (
        merged_sessions(spark, source_dir)
        .where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
               & (F.col("end_time") >= F.col("start_time")))
        .select("user_id", "session_id", "start_time", "end_time")
    )
    order = ["start_time", "session_id"]
    chunk = F.date_trunc("hour", "start_time")
    s = prefix_max(s, ["user_id"], order, F.col("end_time"), chunk, "prev_end", include_current=False)
    opens = F.col("prev_end").isNull() | (
        F.col("start_time") > F.col("prev_end") + F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    s = s.withColumn("opens", opens)
    s = prefix_max(s, ["user_id"], order, F.when(F.col("opens"), F.col("start_time")), chunk, "visit_start")
    return s.groupBy("user_id", "visit_start").agg(
        F.max("end_time").alias("visit_end"), F.count(F.lit(1)).cast("int").alias("sessions"),
    )


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest number of sessions open ([start, end)) at one instant, per UTC day.

    The count open at instant t is (starts <= t) - (ends <= t); the peak of a day is reached at
    one of its session starts or at its midnight. Both are probes into global running sums of
    starts and ends, computed with the chunked prefix scan.
    """
    s = (
        merged_sessions(spark, source_dir)
        .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
               & (F.col("end_time") > F.col("start_time")))
        .select("start_time", "end_time")
    )
    s = materialize(s)
    starts = s.select(F.col("start_time").alias("t"), F.lit(1).alias("ds"), F.lit(0).alias("de"), F.lit(True).alias("probe"))
    ends = s.select(F.col("end_time").alias("t"), F.lit(0).alias("ds"), F.lit(1).alias("de"), F.lit(False).alias("probe"))
    midnights = (
        s.where(F.to_date("end_time") > F.to_date("start_time"))
        .select(F.explode(F.sequence(F.date_add(F.to_date("start_time"), 1), F.to_date("end_time"))).alias("d"))
        .distinct()
        .select(F.col("d").cast("timestamp").alias("t"), F.lit(0).alias("ds"), F.lit(0).alias("de"),
                F.lit(True).alias("probe"))
    )
    # One row per instant, summed before the shuffle: a busy minute doesn't bring all its sessions to one task.
    events = starts.unionByName(ends).unionByName(midnights).groupBy("t").agg(
        F.sum("ds").alias("ds"), F.sum("de").alias("de"), F.bool_or("probe").alias("probe"))
    sums = prefix_sums_by_time(events, "t", ["ds", "de"], F.date_trunc("minute", "t"))
    open_now = F.col("ds_upto") - F.col("de_upto")
    return (
        sums.where("probe")
        .groupBy(F.to_date("t").alias("day")).agg(F.max(open_now).alias("peak_sessions"))
        .where(F.col("peak_sessions") > 0)
    )


def session_duration_outliers(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Sessions more than ``threshold`` population standard deviations from their user's mean minutes."""
    s = materialize(_timed(merged_sessions(spark, source_dir)).where(
        F.col("user_id").isNotNull() & F.col("minutes").isNotNull()).select("session_id", "user_id", "minutes"))
    stats = s.groupBy("user_id").agg(F.avg("minutes").alias("user_mean"), F.stddev_pop("minutes").alias("user_std"))
    z = (F.col("minutes") - F.col("user_mean")) / F.col("user_std")
    return (
        s.select("session_id", "user_id", "minutes").join(stats.where(F.col("user_std") > 0), "user_id")
        .select("session_id", "user_id", "minutes", "user_mean", "user_std", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def heavy_users(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most sessions, with their share of all merged sessions."""
    s = materialize(merged_sessions(spark, source_dir).select("user_id"))
    total = s.select(F.count(F.lit(1))).scalar()
    top = (
        s.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), F.asc("user_id")).limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("user_id"))))
    return ranked.select(F.col("rank").cast("int"), "user_id", "sessions", (F.col("sessions") / total).alias("share"))


def clustered_write(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the merged sessions in folders by UTC start date, rows ordered by user within each
    file, and read the table back from that layout (start_date included).

    Rows are ranged by date and user before the write, so a date gets a few files, each with its own
    stretch of users, instead of one from every task."""
    wh = open_warehouse(spark, warehouse_root)
    table = merged_sessions(spark, source_dir).withColumn("start_date", F.to_date("start_time")).repartitionByRange(
        "start_date", "user_id")
    wh.publish({"user_sessions_by_date": table},
               sort_within={"user_sessions_by_date": ["start_date", "user_id"]},
               partition_by={"user_sessions_by_date": ["start_date"]})
    schema = T.StructType(TABLE_SCHEMAS["user_sessions"].fields + [T.StructField("start_date", T.DateType())])
    return wh.read("user_sessions_by_date", schema)


def session_start_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions by UTC weekday of start (1 = Monday ... 7 = Sunday) and hour of day: sessions,
    distinct users, sessions with a duration and their mean minutes.

    At most 168 groups; the distinct users are counted by one extra grouping on (cell, user) with
    partial aggregation, so a heavy user is deduplicated map-side."""
    s = _timed(merged_sessions(spark, source_dir)).where(F.col("start_time").isNotNull())
    return s.groupBy(
        (F.weekday("start_time") + 1).cast("int").alias("weekday"),
        F.hour("start_time").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count("minutes").alias("timed_sessions"),
        F.avg("minutes").alias("avg_minutes"),
    )


def cross_device_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many device labels users switch between: per number of distinct labels a user's
    merged sessions carry (1 to 4), the users and their sessions. Sessions without a user are
    left out.

    Three groupings, each with partial aggregates before its shuffle, so a user holding a large
    share of the sessions is collapsed to one row per label on the map side."""
    s = merged_sessions(spark, source_dir).where(F.col("user_id").isNotNull())
    per_label = s.groupBy("user_id", device_label_of_row().alias("device")).agg(F.count(F.lit(1)).alias("n"))
    per_user = per_label.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("devices_used"), F.sum("n").alias("sessions"))
    return per_user.groupBy("devices_used").agg(
        F.count(F.lit(1)).alias("users"), F.sum("sessions").alias("sessions"))
