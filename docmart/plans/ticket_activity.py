"""Support tickets over time: what customers did while theirs was open, and how long tickets stay open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions.columns import is_open_status
from docmart.functions.timeparts import MICROS_PER_HOUR, micros_between, utc_timestamp
from docmart.operators.scans import prefix_sums
from docmart.plans.marts import DEFAULT_AS_OF
from docmart.plans.tables import merged_sessions, merged_tickets
from docmart.session import materialize

SECONDS_PER_DAY = 86_400
#: Order of what happens at one instant: a ticket opens before sessions begin or end, and closes after.
OPENS, SESSION, CLOSES = range(3)


def activity_during_tickets(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per merged ticket, the customer's sessions that overlap its open time, and those with a purchase.

    Both are 0 without such sessions and NULL if the ticket's open time isn't known. A ticket that is
    still open is so until ``as_of``.

    No session is ever paired with a ticket. The sessions that overlap a span are those that began by its
    end, less those that had ended before it began; both are running counts along the customer's time,
    so long sessions and customers with very many of either cost nothing extra.
    """
    end = F.when(is_open_status(F.col("status")), utc_timestamp(as_of)).otherwise(F.col("updated_at"))
    tickets = materialize(merged_tickets(spark, source_dir).select(
        "ticket_id", "user_id", "issue_type", F.col("created_at").alias("begin"), end.alias("end")))
    sessions = merged_sessions(spark, source_dir).where("user_id is not null and start_time <= end_time")
    bought = F.coalesce(F.array_contains("actions", "purchase"), F.lit(False)).cast("long")
    none, no_ticket = F.lit(0).cast("long"), F.lit(None).cast("string")

    def moment(at: str, kind: int, ticket=no_ticket, began=none, ended=none, bought_began=none, bought_ended=none):
        return F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), ticket.alias("ticket_id"), began.alias("began"),
                        ended.alias("ended"), bought_began.alias("bought_began"), bought_ended.alias("bought_ended"))

    one, ticket = F.lit(1).cast("long"), F.col("ticket_id")
    moments = sessions.select("user_id", F.explode(F.array(
        moment("start_time", SESSION, began=one, bought_began=bought),
        moment("end_time", SESSION, ended=one, bought_ended=bought))).alias("m")).unionByName(
        tickets.where("user_id is not null and begin <= end").select("user_id", F.explode(F.array(
            moment("begin", OPENS, ticket), moment("end", CLOSES, ticket))).alias("m"))).select("user_id", "m.*")
    counted = prefix_sums(moments, ["user_id"], ["at", "kind"], ["began", "ended", "bought_began", "bought_ended"],
                          F.floor(F.unix_seconds("at") / SECONDS_PER_DAY)).where("ticket_id is not null")
    met = lambda began, ended: F.sum(F.when(F.col("kind") == CLOSES, F.col(f"{began}_upto")).otherwise(-F.col(f"{ended}_upto")))
    per_ticket = counted.groupBy("ticket_id").agg(
        met("began", "ended").alias("sessions"), met("bought_began", "bought_ended").alias("purchase_sessions"))
    known = F.col("begin") <= F.col("end")
    return tickets.join(per_ticket, "ticket_id", "left").select("ticket_id", "issue_type", *(
        F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("sessions", "purchase_sessions")))


def ticket_resolution_curve(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per issue type and number of hours, the share of tickets still unresolved after them (Kaplan-Meier).

    Tickets open at ``as_of`` count as unfinished: they are at risk for as long as they have been open,
    where a mean over resolved tickets would leave out the slowest ones. Everything after the first
    grouping works on one row per issue type and hour.
    """
    is_open = is_open_status(F.col("status"))
    micros = micros_between(F.col("created_at"), F.when(is_open, utc_timestamp(as_of)).otherwise(F.col("updated_at")))
    tickets = merged_tickets(spark, source_dir).where(F.col("status").isNotNull() & (micros >= 0)).select(
        "issue_type", F.floor((micros + MICROS_PER_HOUR - 1) / MICROS_PER_HOUR).cast("int").alias("hours"),
        (~is_open).alias("resolved"))
    by_hour = tickets.groupBy("issue_type", "hours").agg(F.count("*").alias("n"), F.count_if("resolved").alias("resolved"))
    longer = Window.partitionBy("issue_type").orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    steps = by_hour.withColumn("at_risk", F.sum("n").over(longer)).where("resolved > 0")
    shorter = Window.partitionBy("issue_type").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("issue_type", "hours", "at_risk", "resolved",
                        F.product(1 - F.col("resolved") / F.col("at_risk")).over(shorter).alias("open_share"))
