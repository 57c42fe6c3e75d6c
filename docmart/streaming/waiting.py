"""Alerts for support tickets whose customer has waited a full day for an answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions.columns import is_open_status
from docmart.functions.timeparts import parse_text_time
from docmart.session import materialize, new_run_dir
from docmart.sources.warehouse import Warehouse
from docmart.streaming.jobs import read_extract_stream, run_until_caught_up

HOUR = 3_600_000_000
DAY = 24 * HOUR
ALERTS = "ticket_id string, waiting_since long, alerted_at long"
#: The version of each ticket that holds now: its position, the first full hour that has it, since when its customer waits.
VERSIONS = "ticket_id string, hour long, seq long, waiting long"


def _full_hour(micros: Column) -> Column:
    """The first full hour that isn't before this time."""
    return F.ceil(micros / F.lit(HOUR)) * F.lit(HOUR)


def waiting_versions(tickets: DataFrame) -> DataFrame:
    """(ticket_id, seq, extracted, waiting) of each ticket version, times in microseconds. ``waiting`` is the
    time of the last message if that is the customer's and the ticket is open or pending."""
    last = F.try_element_at("messages", F.lit(-1))
    waits = is_open_status(F.col("status")) & (last["sender"] == "user")
    return tickets.select("ticket_id", F.col("_seq").alias("seq"), F.unix_micros("_extracted_at").alias("extracted"),
                          F.when(waits, F.unix_micros(parse_text_time(last["timestamp"]))).alias("waiting"))


def versions_in_force(current: DataFrame, new: DataFrame) -> DataFrame:
    """Versions that held at some full hour, with the hour ``until`` which they did (none for the last).

    ``current`` has the last version known of each ticket, ``new`` those that came since. Of an hour's versions
    the newest counts, unless an earlier hour brought a newer one.
    """
    hourly = current.unionByName(new.where("ticket_id is not null").select(
        "ticket_id", _full_hour(F.col("extracted")).alias("hour"), "seq", "waiting"))
    newest = hourly.groupBy("ticket_id", "hour").agg(F.max("seq").alias("seq"), F.max_by("waiting", "seq").alias("waiting"))
    in_order = Window.partitionBy("ticket_id").orderBy("hour")
    earlier = F.max("seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    held = newest.withColumn("_earlier", earlier).where("_earlier is null or seq > _earlier").drop("_earlier")
    return held.withColumn("until", F.lead("hour").over(in_order))


def due_alerts(versions: DataFrame, clock: int | None) -> DataFrame:
    """The first full hour, up to ``clock``, at which each waiting message was a day old while its version held."""
    due = F.greatest("hour", _full_hour(F.col("waiting") + F.lit(DAY)))
    return versions.withColumn("due", due).where(
        F.col("waiting").isNotNull() & (F.col("due") <= F.lit(clock)) & (F.col("until").isNull() | (F.col("due") < F.col("until")))
    ).groupBy("ticket_id", F.col("waiting").alias("waiting_since")).agg(F.min("due").alias("alerted_at"))


def waiting_ticket_alerts(spark: SparkSession, landing_dir: str, root: str | None = None,
                          files_per_batch: int = 1) -> DataFrame:
    """Alerts (ticket_id, waiting_since, alerted_at) from all ticket versions that have landed, once for each
    message that waited.

    Extract times are the clock: alerts come at full hours, also in hours that deliver nothing. A batch must
    hold whole extract hours, and batches come in their order. Reusing ``root`` resumes after the last batch.

    A batch's alerts are published together with the versions that hold after it. If it is replayed, it finds
    its own alerts there and raises none again.
    """
    root = root or new_run_dir(spark, "waiting-tickets")
    wh = Warehouse(spark, f"{root}/tickets")

    def raised() -> DataFrame:
        paths = wh.tables().get("alerts")
        return spark.read.schema(ALERTS).parquet(*paths) if paths else spark.createDataFrame([], ALERTS)

    def follow(batch: DataFrame, batch_id: int) -> None:
        # Versions without a ticket still move the clock.
        clock = batch.agg(F.max("extracted")).first()[0]
        current = wh.read("versions", spark.createDataFrame([], VERSIONS).schema)
        versions = materialize(versions_in_force(current, batch))
        staged = wh.stage({
            "versions": versions.where("until is null").drop("until"),
            "alerts": due_alerts(versions, clock).join(raised(), ["ticket_id", "waiting_since"], "left_anti")})
        wh.commit(staged, append=["alerts"])
        wh.remove_expired()

    run_until_caught_up(waiting_versions(read_extract_stream(spark, landing_dir, "ticket_docs", files_per_batch)),
                        f"{root}/checkpoint", follow)
    return raised().select("ticket_id", F.timestamp_micros("waiting_since").alias("waiting_since"),
                           F.timestamp_micros("alerted_at").alias("alerted_at"))
