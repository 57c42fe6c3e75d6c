"""Headline figures of both marts for every past day, as the warehouse stood at that day's end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions.columns import is_open_status
from docmart.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from docmart.plans.load import open_warehouse
from docmart.schemas import SESSIONS, TICKETS, Entity
from docmart.session import materialize
from docmart.sources.documents import read_documents

_UP_TO_NOW = (Window.unboundedPreceding, 0)


def daily_states(docs: DataFrame, entity: Entity, first: list[str], last: list[str], first_day: dt.date) -> DataFrame:
    """(day, change, first, last): each change of a merged row, dated by the first day whose end saw it.

    The new state comes with ``change`` 1, the one it replaces with -1, so sums over days up to D
    describe the table at the end of D. ``first`` and ``last`` are structs of the columns that keep
    the first and take the last arriving value. A key has at most one state a day.
    """
    day = F.greatest(F.to_date(F.col("_extracted_at") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(first_day))
    daily = docs.where(F.col(entity.key).isNotNull()).groupBy(entity.key, day.alias("day")).agg(
        F.min(F.struct("_seq", *first)).alias("first"), F.max(F.struct("_seq", *last)).alias("last"))
    by_day = Window.partitionBy(entity.key).orderBy("day")
    so_far = by_day.rowsBetween(*_UP_TO_NOW)
    state = daily.select(entity.key, "day", F.struct(
        F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last")).alias("new"))
    both = state.withColumn("old", F.lag("new").over(by_day))
    changes = F.array(F.struct(F.lit(1).alias("change"), F.col("new").alias("s")),
                      F.struct(F.lit(-1).alias("change"), F.col("old").alias("s")))
    return both.select("day", F.explode(changes).alias("c")).where("c.s is not null").select(
        "day", "c.change", "c.s.first", "c.s.last")


def _spent(start: Column, end: Column) -> list[Column]:
    """Changes of the summed microseconds between two times and of the rows that have both."""
    micros = micros_between(start, end).cast("decimal(38,0)")
    return [F.sum(F.col("change") * micros).alias("micros"), F.sum(F.when(micros.isNotNull(), F.col("change"))).alias("timed")]


def daily_mart_history(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                       first_day: dt.date = dt.date(2024, 1, 1), days: int = 31) -> DataFrame:
    """Per UTC day: merged sessions, their users and minutes, merged tickets, open ones and their mean
    resolution hours, over what had been extracted by the day's end. Publishes and returns the history.

    Deliveries collapse to one state per key and day before anything is ordered, and the figures are
    running sums over one row a day.
    """
    states = daily_states(read_documents(spark, source_dir, SESSIONS.docs_table), SESSIONS, ["start_time"],
                          ["user_id", "end_time"], first_day)
    per_user = materialize(states.groupBy("day", F.col("last.user_id").alias("user_id")).agg(
        F.sum("change").alias("sessions"), *_spent(F.col("first.start_time"), F.col("last.end_time"))))
    # A user counts while they have a session; the same session may pass from one user to another.
    by_day = Window.partitionBy("user_id").orderBy("day")
    held = per_user.where("user_id is not null").select(
        "user_id", "day", (F.sum("sessions").over(by_day.rowsBetween(*_UP_TO_NOW)) > 0).cast("int").alias("held"))
    users = held.select("day", (F.col("held") - F.coalesce(F.lag("held").over(by_day), F.lit(0))).alias("users"))
    sessions = per_user.groupBy("day").agg(
        F.sum("sessions").alias("sessions"), F.sum("micros").alias("session_micros"), F.sum("timed").alias("timed_sessions"))
    states = daily_states(read_documents(spark, source_dir, TICKETS.docs_table), TICKETS, ["created_at"],
                          ["status", "updated_at"], first_day)
    tickets = states.groupBy("day").agg(
        F.sum("change").alias("tickets"), F.sum(F.when(is_open_status(F.col("last.status")), F.col("change"))).alias("open_tickets"),
        *_spent(F.col("first.created_at"), F.col("last.updated_at")))
    calendar = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    steps = (calendar.join(sessions, "day", "left").join(users.groupBy("day").agg(F.sum("users").alias("users")), "day", "left")
             .join(tickets, "day", "left"))
    running = Window.orderBy("day").rowsBetween(*_UP_TO_NOW)
    total = lambda name: F.coalesce(F.sum(name).over(running), F.lit(0))
    history = steps.select(
        "day", total("sessions").alias("sessions"), total("users").alias("users"),
        F.when(total("timed_sessions") > 0, total("session_micros").cast("double") / MICROS_PER_MINUTE).alias("session_minutes"),
        total("tickets").alias("tickets"), total("open_tickets").alias("open_tickets"),
        F.when(total("timed") > 0, total("micros").cast("double") / total("timed") / MICROS_PER_HOUR)
        .alias("avg_resolution_hours"))
    wh = open_warehouse(spark, warehouse_root)
    wh.publish({"daily_mart_history": history})
    return wh.read("daily_mart_history")
