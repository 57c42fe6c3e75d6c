"""Structured Streaming forms of the load and of live counters over the document exports.

Input: a landing folder per export into which the extractor drops Parquet files. Each stream reads
it with the export's schema and a fixed number of files per micro-batch; results don't depend on
how extract hours are split into files or in which order those land.

Merging streams use ``foreachBatch`` with the same keyed merge as the batch load. The merge is
idempotent and order-insensitive over ``_seq``, so the at-least-once replay of a batch after a
restart changes nothing, and stopping after any batch and resuming from the checkpoint gives the
batch result. No stream has a lateness cut-off except the one whose purpose is the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.columns import is_open_status
from docmart.operators.merge import FIRST_SEQ, LAST_SEQ, upsert
from docmart.operators.validate import assert_valid_keys
from docmart.plans.load import (
    create_tables_if_absent, load_batches, merged_batches, open_warehouse, row_counts, without_erased,
)
from docmart.schemas import DOC_SCHEMAS, ENTITIES, ENTITY_BY_DOCS, SESSIONS, TICKETS
from docmart.session import materialize, new_run_dir, prepare_session
from docmart.sources.warehouse import Warehouse

OPEN_TICKETS_SCHEMA = T.StructType([T.StructField("issue_type", T.StringType()),
                                    T.StructField("open_tickets", T.LongType())])
EVENT_COLUMNS = ["_id", "_seq", "_extracted_at", "event_id", "timestamp", "event_type", "details"]


def read_extract_stream(spark: SparkSession, landing_dir: str, docs_table: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed extract files of one export, ``files_per_batch`` files per micro-batch."""
    prepare_session(spark)
    return (
        spark.readStream.schema(DOC_SCHEMAS[docs_table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append", sink: Mapping[str, str] | None = None,
                        state_partitions: int | None = None) -> None:
    """Process everything that has landed, in micro-batches, then stop (``availableNow``).

    Progress is kept in ``checkpoint``; a later call resumes after the last committed batch.
    ``state_partitions`` fixes the number of state-store partitions of a new stateful query (it
    is recorded in the checkpoint on the first run and kept on restarts).
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink["format"]).option("path", sink["path"])
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def _streaming_root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return root or new_run_dir(spark, purpose)


def merge_stream(spark: SparkSession, landing_dir: str, docs_table: str, wh: Warehouse, checkpoint: str,
                 files_per_batch: int) -> None:
    """Merge every landed batch of one export into its warehouse table."""
    entity = ENTITY_BY_DOCS[docs_table]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        load_batches(wh, {entity.table: batch})

    run_until_caught_up(read_extract_stream(spark, landing_dir, docs_table, files_per_batch), checkpoint, merge_batch)


def incremental_load(spark: SparkSession, landing: Mapping[str, str], root: str | None = None,
                     files_per_batch: int = 1) -> DataFrame:
    """Streaming hourly load of all five exports; returns (table_name, row_count).

    ``landing`` maps export name (``session_docs`` ...) to its landing folder. ``root`` holds the
    warehouse and the checkpoints; reusing it resumes where the last run stopped. The five streams
    run one after another so that one writer at a time publishes the warehouse.
    """
    root = _streaming_root(spark, root, "incremental")
    wh = open_warehouse(spark, f"{root}/warehouse")
    for e in ENTITIES:
        if e.docs_table in landing:
            merge_stream(spark, landing[e.docs_table], e.docs_table, wh, f"{root}/checkpoints/{e.table}",
                         files_per_batch)
    create_tables_if_absent(wh, [e.table for e in ENTITIES])
    return row_counts(wh, [e.table for e in ENTITIES])


def streaming_session_merge(spark: SparkSession, landing_dir: str, root: str | None = None,
                            files_per_batch: int = 1) -> DataFrame:
    """Merge landed session batches into user_sessions; returns the table after the last batch."""
    root = _streaming_root(spark, root, "session-stream")
    wh = open_warehouse(spark, f"{root}/warehouse")
    merge_stream(spark, landing_dir, SESSIONS.docs_table, wh, f"{root}/checkpoints/user_sessions", files_per_batch)
    create_tables_if_absent(wh, [SESSIONS.table])
    return wh.read(SESSIONS.table).drop(FIRST_SEQ, LAST_SEQ)


def open_ticket_counts(tickets: DataFrame) -> DataFrame:
    """Open or pending tickets per issue type over a merged ticket table (0 when none)."""
    return tickets.groupBy("issue_type").agg(
        F.count_if(F.coalesce(is_open_status(F.col("status")), F.lit(False))).alias("open_tickets")
    )


def streaming_open_tickets(spark: SparkSession, landing_dir: str, root: str | None = None,
                           files_per_batch: int = 1) -> DataFrame:
    """Keep the merged ticket table and its open-ticket counts per issue type current, batch by batch."""
    root = _streaming_root(spark, root, "ticket-stream")
    wh = open_warehouse(spark, f"{root}/warehouse")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        assert_valid_keys({TICKETS.table: (batch, TICKETS.key)})
        staged = wh.stage(merged_batches(without_erased(wh, {TICKETS.table: batch})))
        tickets = wh.read_parts(TICKETS.table, [*wh.tables().get(TICKETS.table, ()), staged[TICKETS.table]])
        staged.update(wh.stage({"open_tickets_by_issue": open_ticket_counts(tickets)}))
        wh.commit(staged, append=[TICKETS.table])

    run_until_caught_up(read_extract_stream(spark, landing_dir, TICKETS.docs_table, files_per_batch),
                        f"{root}/checkpoints/support_tickets", merge_batch)
    return wh.read("open_tickets_by_issue", OPEN_TICKETS_SCHEMA)


def pass_events_once(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int,
                     derive: Callable[[DataFrame], DataFrame] | None = None) -> Warehouse:
    """Publish each event delivery once, however late it lands and however its hour is split into files.

    Copies of a delivery share ``_seq`` and ``_extracted_at``, so a batch is compared only with the
    earlier output of its own extract hours. Each batch is one published table named for it: a
    replayed batch takes its own place again. ``derive`` gives a second table for each batch, made
    from its new rows and published with them.
    """
    wh = Warehouse(spark, f"{root}/events_once")
    schema = DOC_SCHEMAS["event_docs"]

    def pass_once(batch: DataFrame, batch_id: int) -> None:
        name = f"batch_{batch_id}"
        rows = materialize(batch.dropDuplicates(["_seq"]))
        first, last = rows.agg(F.min("_extracted_at"), F.max("_extracted_at")).first()
        earlier = _paths(wh, "batch_", skip=name)
        if earlier and first:
            seen = spark.read.schema(schema).parquet(*earlier).where(F.col("_extracted_at").between(first, last))
            rows = materialize(rows.join(seen.select("_seq"), "_seq", "left_anti"))
        wh.publish({name: rows} | ({f"derived_{batch_id}": derive(rows)} if derive else {}))

    run_until_caught_up(read_extract_stream(spark, landing_dir, "event_docs", files_per_batch),
                        f"{root}/checkpoints/events_once", pass_once)
    return wh


def _paths(wh: Warehouse, prefix: str, skip: str = "") -> list[str]:
    return [p for table, parts in wh.tables().items() if table.startswith(prefix) and table != skip for p in parts]


def _read_all(wh: Warehouse, prefix: str, schema: T.StructType) -> DataFrame:
    paths = _paths(wh, prefix)
    return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)


def streaming_event_dedup(spark: SparkSession, landing_dir: str, root: str | None = None,
                          files_per_batch: int = 1) -> DataFrame:
    """Every event delivery that has landed, once."""
    wh = pass_events_once(spark, landing_dir, _streaming_root(spark, root, "event-dedup"), files_per_batch)
    return _read_all(wh, "batch_", DOC_SCHEMAS["event_docs"]).select(*EVENT_COLUMNS)


def streaming_flagged_reviews(spark: SparkSession, landing_dir: str, root: str | None = None,
                              files_per_batch: int = 1) -> DataFrame:
    """Reviews flagged for the first time, per extract hour.

    Each batch's flagged deliveries are merged into a keyed table of first flags (the smallest
    ``_seq`` wins), so a review counts once, in the hour of its first flagged delivery, whatever the
    batch size and however often a batch is replayed.
    """
    root = _streaming_root(spark, root, "flag-stream")
    wh = open_warehouse(spark, f"{root}/warehouse")
    columns = ["review_id", "_extracted_at"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.where((F.col("moderation_status") == "flagged") & F.col("review_id").isNotNull())
        stored = wh.read("first_flags")
        merged = upsert(stored, flagged.select("review_id", "_extracted_at", "_seq"), "review_id",
                        ["_extracted_at"], [], columns)
        wh.publish({"first_flags": merged})

    run_until_caught_up(read_extract_stream(spark, landing_dir, "review_docs", files_per_batch),
                        f"{root}/checkpoints/first_flags", merge_batch)
    flags = wh.read("first_flags")
    if flags is None:
        return spark.createDataFrame([], "extracted_at timestamp, newly_flagged bigint")
    return flags.groupBy(F.col("_extracted_at").alias("extracted_at")).agg(F.count(F.lit(1)).alias("newly_flagged"))


def count_by_extract_hour(events: DataFrame) -> DataFrame:
    """Events per extract hour, one-hour window and type, with the latest event time of each group."""
    return events.where(F.col("timestamp").isNotNull()).groupBy(
        "_extracted_at", F.date_trunc("hour", "timestamp").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("latest"))


def drop_late_windows(counts: DataFrame, watermark_hours: int) -> DataFrame:
    """(window_start, event_type, events) from counts per extract hour, without the events that came
    after the watermark had passed their window.

    The watermark of an extract hour is the largest event time of all earlier ones minus
    ``watermark_hours``. It is a running maximum over one row for each extract hour.
    """
    earlier = Window.orderBy("_extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("_extracted_at").agg(F.max("latest").alias("latest")).select(
        "_extracted_at", (F.max("latest").over(earlier) - F.make_interval(hours=F.lit(watermark_hours))).alias("mark"))
    in_time = F.col("mark").isNull() | (F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.col("mark"))
    return counts.join(marks, "_extracted_at").where(in_time).groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"))


def streaming_hourly_event_counts(spark: SparkSession, landing_dir: str, root: str | None = None,
                                  watermark_hours: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Event counts per one-hour window and event type, dropping events later than a watermark.

    Each batch publishes the counts of its new deliveries by extract hour, together with the
    deliveries themselves, so every delivery counts once through restarts and replays. The
    watermarks apply on reading: the result doesn't depend on how hours are split into files or
    files into batches.
    """
    wh = pass_events_once(spark, landing_dir, _streaming_root(spark, root, "event-counts"), files_per_batch,
                          count_by_extract_hour)
    schema = T.StructType.fromDDL(
        "_extracted_at timestamp, window_start timestamp, event_type string, events long, latest timestamp")
    return drop_late_windows(_read_all(wh, "derived_", schema), watermark_hours)
