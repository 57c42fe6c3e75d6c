"""Support analytics: messages, first response, backlog, status history, daily summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions.columns import is_open_status
from docmart.functions.timeparts import hours_between, minutes_between, parse_text_time
from docmart.operators.scans import prefix_max
from docmart.operators.versions import with_previous
from docmart.plans.tables import merged_sessions, merged_tickets
from docmart.session import materialize
from docmart.sources.documents import distinct_deliveries, read_documents

def ticket_messages_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per message of every merged ticket, with its 1-based position and parsed send time."""
    t = merged_tickets(spark, source_dir)
    return t.select("ticket_id", F.posexplode("messages").alias("pos", "m")).select(
        "ticket_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.sender").alias("sender"),
        F.col("m.message").alias("message"),
        parse_text_time(F.col("m.timestamp")).alias("sent_at"),
    )


def ticket_first_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merged ticket: first customer message, first later support reply, minutes between.

    Works on each ticket's own message list with higher-order functions: no explode, no shuffle.
    """
    t = merged_tickets(spark, source_dir)
    indexed = F.transform("messages", lambda m, i: F.struct(i.alias("i"), m["sender"].alias("sender"),
                                                            m["timestamp"].alias("ts")))
    first_user = F.try_element_at(F.filter(indexed, lambda x: x["sender"] == "user"), F.lit(1))
    first_support = F.try_element_at(
        F.filter(indexed, lambda x: (x["sender"] == "support") & (x["i"] > first_user["i"])), F.lit(1)
    )
    out = t.select(
        "ticket_id", "issue_type",
        parse_text_time(first_user["ts"]).alias("first_user_at"),
        parse_text_time(first_support["ts"]).alias("first_support_at"),
    )
    return out.withColumn("response_minutes", minutes_between(F.col("first_user_at"), F.col("first_support_at")))


def support_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC creation day and issue type: tickets, still open, mean resolution hours."""
    t = merged_tickets(spark, source_dir).where(F.col("created_at").isNotNull())
    return t.groupBy(F.to_date("created_at").alias("day"), "issue_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.coalesce(is_open_status(F.col("status")), F.lit(False))).alias("open_tickets"),
        F.avg(hours_between(F.col("created_at"), F.col("updated_at"))).alias("avg_resolution_hours"),
    )


def ticket_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_deliveries(read_documents(spark, source_dir, "ticket_docs")).where(F.col("ticket_id").isNotNull())


def ticket_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket's first delivery and every delivery whose status differs from the one before."""
    d = ticket_deliveries(spark, source_dir).select("ticket_id", "_seq", "_extracted_at", "status")
    h = with_previous(d, "ticket_id", ["status"])
    changed = F.col("prev_seq").isNull() | ~F.col("status").eqNullSafe(F.col("prev_status"))
    return h.where(changed).select(
        "ticket_id", "_seq", "status", F.col("prev_status").alias("previous_status"),
        F.col("_extracted_at").alias("changed_at"),
    )


def ticket_backlog_daily(spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2024, 1, 1),
                         days: int = 31) -> DataFrame:
    """Open or pending tickets at the end of each day, from the delivered versions.

    A delivery is a ticket's state from the first day whose cut-off (next midnight) it precedes,
    until a later delivery takes over. Each (ticket, day) state becomes a +1/-1 step on the days it
    is open; a running sum over the small per-day table gives the backlog.
    """
    d = ticket_deliveries(spark, source_dir).select("ticket_id", "_seq", "_extracted_at", "status")
    last_day = first_day + dt.timedelta(days=days - 1)
    # The first report day whose cut-off (day + 1 at 00:00) is at or after the delivery.
    becomes = F.to_date(F.col("_extracted_at") - F.expr("INTERVAL 1 MICROSECOND"))
    per_day = d.groupBy("ticket_id", becomes.alias("day")).agg(F.max(F.struct("_seq", "status")).alias("last"))
    # A version that arrives late keeps its place in the order: the state of a day is that of the
    # largest position so far.
    w = Window.partitionBy("ticket_id").orderBy("day")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.select("ticket_id", "day", F.max("last").over(so_far)["status"].alias("status"))
    spans = per_day.select(
        "ticket_id",
        F.greatest(F.col("day"), F.lit(first_day)).alias("from_day"),
        F.least(F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last_day)), F.lit(last_day)).alias("to_day"),
        F.coalesce(is_open_status(F.col("status")), F.lit(False)).alias("open"),
    ).where(F.col("open") & (F.col("from_day") <= F.col("to_day")))
    steps = spans.select(F.col("from_day").alias("day"), F.lit(1).alias("step")).unionByName(
        spans.select(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("step"))
    ).groupBy("day").agg(F.sum("step").alias("step"))
    calendar = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    daily = calendar.join(steps, "day", "left").select("day", F.coalesce("step", F.lit(0)).alias("step"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", F.sum("step").over(running).cast("long").alias("open_tickets"))


def _has_sender(sender: str) -> Column:
    """True when some message of the ticket was sent by exactly ``sender``; NULL lists and
    NULL messages count as no message."""
    return F.coalesce(F.exists("messages", lambda m: m["sender"] == sender), F.lit(False))


def bot_deflection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue type (as stored): how many merged tickets the bot answered, how many a support
    agent answered, how many only the bot answered, and how many of those ended resolved or
    closed; deflection_rate is that last count over all tickets of the type.

    Each ticket's own message list is tested with higher-order functions (no explode); the one
    shuffle is the grouping by issue type, with partial counts before it."""
    t = merged_tickets(spark, source_dir).select(
        "issue_type",
        _has_sender("bot").alias("bot"),
        _has_sender("support").alias("support"),
        F.col("status").isin("resolved", "closed").alias("done"),
    )
    bot_only = F.col("bot") & ~F.col("support")
    counts = t.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("bot").alias("bot_replied"),
        F.count_if("support").alias("support_replied"),
        F.count_if(bot_only).alias("bot_only"),
        F.count_if(bot_only & F.coalesce(F.col("done"), F.lit(False))).alias("bot_only_closed"),
    )
    return counts.withColumn("deflection_rate", F.col("bot_only_closed") / F.col("tickets"))


def message_volume_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support workload per UTC day of sending and sender (as stored): messages of merged tickets,
    the distinct tickets they belong to, and their mean length in characters (NULL texts left out
    of the mean). Messages without a readable send time are not counted.

    The messages are flattened per ticket without a shuffle; the grouping aggregates partially
    first, so a busy day or sender is summed map-side."""
    m = ticket_messages_flat(spark, source_dir).where(F.col("sent_at").isNotNull())
    return m.groupBy(F.to_date("sent_at").alias("day"), "sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.avg(F.char_length("message")).alias("avg_chars"),
    )


def session_before_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merged ticket: the user's last session that started at or before it, the page that session
    ended on and the minutes between; NULL where there is none. It shows what leads to support contacts.

    Sessions and tickets go on one timeline per user, cut into hours, and a running maximum over it
    carries each session to the tickets after it, so a user with very many sessions uses many tasks.
    """
    page = F.try_element_at("pages_visited", F.lit(-1))
    sessions = merged_sessions(spark, source_dir).where("user_id is not null and start_time is not null").select(
        "user_id", F.col("start_time").alias("at"), F.lit(0).alias("kind"),
        F.struct("start_time", "session_id", page.alias("last_page")).alias("session"))
    tickets = merged_tickets(spark, source_dir).select(
        "user_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "ticket_id", "issue_type")
    # Tickets without a user or a time find no session; they need no place on a timeline.
    placed = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    tickets = materialize(tickets)
    timeline = sessions.unionByName(tickets.where(placed), allowMissingColumns=True)
    found = prefix_max(timeline, ["user_id"], ["at", "kind"], F.col("session"), F.date_trunc("hour", "at"), "last")
    answered = found.where("kind = 1").select("ticket_id", "issue_type", "at", "last")
    rest = tickets.where(~placed).select("ticket_id", "issue_type", "at")
    return answered.unionByName(rest, allowMissingColumns=True).select(
        "ticket_id", "issue_type", F.col("last.session_id").alias("session_id"), F.col("last.last_page").alias("last_page"),
        minutes_between(F.col("last.start_time"), F.col("at")).alias("minutes_before"))
