"""The two reporting marts, rebuilt in full on each run.

user_activity_mart: one row per user and device-flag combination (the flags are the grain, the
label only names it), with session count, total minutes, mean page count, total actions and the
user's most visited page over all of their sessions.

support_efficiency_mart: one row per ticket with resolution hours, open flag and age in days.

Plan shape: the group aggregate and the per-user page ranking are two partial aggregations that
meet in one join on user_id, over already-aggregated rows; no window holds a whole user.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.columns import DEVICE_FLAGS, device_label_of_row, is_open_status, list_length
from docmart.functions.timeparts import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, div_round_half_away, micros_between, round_micros,
    utc_timestamp, whole_days_between,
)
from docmart.plans.load import open_warehouse
from docmart.plans.tables import merged_sessions, merged_tickets
from docmart.schemas import SUPPORT_EFFICIENCY_MART_SCHEMA, USER_ACTIVITY_MART_SCHEMA
from docmart.session import materialize

# Clock value the marts measure ages against unless a run passes its own.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)


def page_visits(sessions: DataFrame, sign: Column | int = 1, by: Sequence[str] = ()) -> DataFrame:
    """(user_id, page, visits) of all non-NULL users; repeats count, NULL elements included. ``sign`` says
    how often each row counts, -1 taking it back. Rows that differ in a column of ``by`` are counted apart."""
    return (sessions.where(F.col("user_id").isNotNull())
            .select(*by, "user_id", F.lit(sign).alias("_sign"), F.explode("pages_visited").alias("page"))
            .groupBy(*by, "user_id", "page").agg(F.sum("_sign").alias("visits")))


def visit_rank() -> Column:
    """Orders a user's pages, most visited first; ties go to the smallest text, NULL last."""
    return F.struct(
        (-F.col("visits")).alias("neg_count"),
        F.col("page").isNull().alias("page_is_null"),
        F.col("page").alias("page"),
    )


def most_visited_page(visits: DataFrame) -> DataFrame:
    """Per user the most frequent page; ties go to the smallest text, NULL last. Users without pages get
    no row."""
    best = visits.groupBy("user_id").agg(F.min(visit_rank()).alias("best"))
    return best.select("user_id", F.col("best.page").alias("most_visited_page"))


def activity_sums(sessions: DataFrame, sign: Column | int = 1, by: Sequence[str] = ()) -> DataFrame:
    """What the activity mart adds up per user and device flags; every sum can be added to or taken back.
    Rows that differ in a column of ``by`` are added up apart."""
    sign = F.lit(sign)
    micros = micros_between(F.col("start_time"), F.col("end_time")).cast("decimal(20,0)")
    pages = list_length(F.col("pages_visited"))
    actions = list_length(F.col("actions"))
    return sessions.groupBy(*by, "user_id", *DEVICE_FLAGS).agg(
        F.sum(sign).alias("_sessions"),
        F.sum(sign * micros).alias("_micros"), F.sum(F.when(micros.isNotNull(), sign)).alias("_timed"),
        F.sum(sign * pages.cast("decimal(20,0)")).alias("_pages"), F.sum(F.when(pages.isNotNull(), sign)).alias("_paged"),
        F.sum(sign * actions.cast("long")).alias("_actions"), F.sum(F.when(actions.isNotNull(), sign)).alias("_acted"),
    )


def mart_rows(sums: DataFrame, visits: DataFrame) -> DataFrame:
    """The activity mart from its sums and page visits, device flags included."""
    return mart_values(sums.join(most_visited_page(visits), on="user_id", how="left"))


def mart_values(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mart rows from sums that come with their user's most visited page; columns of ``by`` are kept."""
    avg_pages = F.when(
        F.col("_paged") > 0,
        (div_round_half_away(F.col("_pages") * 100, F.col("_paged")) / 100).cast("decimal(10,2)"),
    )
    return sums.select(
        *by, "user_id",
        F.col("_sessions").cast("int").alias("session_count"),
        round_micros(F.when(F.col("_timed") > 0, F.col("_micros")), MICROS_PER_MINUTE).cast("int").alias("total_session_time"),
        avg_pages.alias("avg_pages_visited"),
        F.when(F.col("_acted") > 0, F.col("_actions")).cast("int").alias("total_actions"),
        "most_visited_page",
        device_label_of_row().alias("primary_device"),
        *DEVICE_FLAGS,
    )


def user_activity(sessions: DataFrame) -> DataFrame:
    """The activity mart over a merged session table."""
    return mart_rows(activity_sums(sessions), page_visits(sessions)).drop(*DEVICE_FLAGS)


def support_efficiency(tickets: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The support mart over a merged ticket table; a pure projection, no shuffle."""
    micros = micros_between(F.col("created_at"), F.col("updated_at"))
    return tickets.select(
        "ticket_id", "user_id", "issue_type", "status",
        round_micros(micros, MICROS_PER_HOUR, 2).cast("decimal(10,2)").alias("resolution_time_hours"),
        is_open_status(F.col("status")).alias("is_open"),
        whole_days_between(F.col("created_at"), utc_timestamp(as_of)).cast("int").alias("days_created"),
    )


def user_activity_mart(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the activity mart from the merged sessions and return the published mart."""
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"user_activity_mart": user_activity(materialize(merged_sessions(spark, source_dir)))})
    return wh.read("user_activity_mart", USER_ACTIVITY_MART_SCHEMA)


def support_efficiency_mart(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the support mart from the merged tickets and return the published mart."""
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"support_efficiency_mart": support_efficiency(merged_tickets(spark, source_dir), as_of)})
    return wh.read("support_efficiency_mart", SUPPORT_EFFICIENCY_MART_SCHEMA)
