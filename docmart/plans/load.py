"""The hourly load: normalize every collection export and merge it into its keyed table.

Flow per run: read the five exports -> validate keys for all of them in one job (a NULL or
over-long key refuses the whole load before anything is written) -> merge each export's deliveries
-> append them to the five tables at once. Stored rows are neither read nor rewritten. A rerun over deliveries already
merged produces the same tables; an empty export leaves its table as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.timeparts import utc_timestamp
from docmart.operators.merge import FIRST_SEQ, LAST_SEQ
from docmart.operators.validate import assert_valid_keys
from docmart.plans.tables import merge_deliveries, storage_columns, to_storage
from docmart.schemas import (
    ENTITIES, ENTITY_BY_TABLE, EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, SHORT_TEXT_LIMIT, SUPPORT_EFFICIENCY_MART_SCHEMA, TABLE_SCHEMAS, TICKETS,
    TRANSFORM_LOG_SCHEMA, USER_ACTIVITY_MART_SCHEMA, Entity,
)
from docmart.session import materialize, new_run_dir, short_lived_shuffles
from docmart.sources.documents import read_export_lines, read_present_documents
from docmart.sources.staged import classify_lines, document_fields, read_snapshot, write_snapshot
from docmart.sources.warehouse import Warehouse


#: Snapshots merged so far, and the position after the last document of each.
SNAPSHOTS = "loaded_snapshots"
SNAPSHOTS_SCHEMA = "snapshot string, end_position long"
POSITIONS_SCHEMA = T.StructType([T.StructField(LAST_SEQ, T.LongType())])
#: Users erased on request, and the keys of the rows that this removed.
ERASED_USERS = "erased_users"
ERASED_USERS_SCHEMA = "user_id string"
ERASED_KEYS = "erased_keys"
ERASED_KEYS_SCHEMA = "table_name string, key_value string"


def stored_schema(table: str) -> T.StructType:
    """A warehouse table as stored: its columns plus the two merge positions."""
    return T.StructType(TABLE_SCHEMAS[table].fields + [
        T.StructField(FIRST_SEQ, T.LongType()), T.StructField(LAST_SEQ, T.LongType()),
    ])


def open_warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))


def merged_batches(batches: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One stored row for each key of each batch; ``batches`` maps table name -> raw document rows."""
    return {t: to_storage(ENTITY_BY_TABLE[t], merge_deliveries(ENTITY_BY_TABLE[t], rows)) for t, rows in batches.items()}


def without_erased(wh: Warehouse, batches: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``batches`` without the deliveries of erased users and those of rows removed with them."""
    if ERASED_USERS not in wh.tables():
        return batches
    users, keys = wh.read(ERASED_USERS), wh.read(ERASED_KEYS)
    kept = {}
    for table, rows in batches.items():
        if "user_id" in rows.columns:
            key = ENTITY_BY_TABLE[table].key
            removed = keys.where(F.col("table_name") == table).select(F.col("key_value").alias(key))
            rows = rows.join(users, "user_id", "left_anti").join(removed, key, "left_anti")
        kept[table] = rows
    return kept


def load_batches(wh: Warehouse, batches: dict[str, DataFrame], validated: bool = False) -> None:
    """Validate (unless the caller just did), merge and append one batch per table, all or nothing."""
    if not validated:
        assert_valid_keys({t: (df, ENTITY_BY_TABLE[t].key) for t, df in batches.items()})
    wh.publish(merged_batches(without_erased(wh, batches)), append=True)


def read_exports(spark: SparkSession, source_dir: str, entities: Sequence[Entity] = ENTITIES) -> dict[str, DataFrame]:
    """The exports to load; an absent one is an empty typed frame and leaves its table as it is."""
    return {e.table: read_present_documents(spark, source_dir, e.docs_table) for e in entities}


def create_tables_if_absent(wh: Warehouse, tables: Sequence[str] | None = None) -> list[str]:
    """Publish an empty, typed table for every warehouse table not yet in the manifest."""
    spark = wh.spark
    schemas = {t: stored_schema(t) for t in TABLE_SCHEMAS}
    schemas.update({"transform_log": TRANSFORM_LOG_SCHEMA, "user_activity_mart": USER_ACTIVITY_MART_SCHEMA,
                    "support_efficiency_mart": SUPPORT_EFFICIENCY_MART_SCHEMA})
    present = wh.tables()
    missing = [t for t in (tables or list(schemas)) if t not in present]
    if missing:
        wh.publish({t: spark.createDataFrame([], schemas[t]) for t in missing})
    return missing


def stamp_ingest_time(rows: DataFrame, as_of, column: str = "ingested_at") -> DataFrame:
    """Add the run's insert time as a column; merged as a first-arrival column it keeps the time a
    key was first inserted (an insert-only default)."""
    return rows.withColumn(column, utc_timestamp(as_of))


def row_counts(wh: Warehouse, tables: Sequence[str], label: str = "row_count") -> DataFrame:
    """One row per table with its current row count, computed in one job when collected."""
    parts = [
        wh.read(t).agg(F.count(F.lit(1)).alias(label)).select(F.lit(t).alias("table_name"), label)
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load all five exports into the warehouse; returns (table_name, row_count) after the load."""
    wh = open_warehouse(spark, warehouse_root)
    exports = read_exports(spark, source_dir)
    assert_valid_keys({e.table: (exports[e.table], e.key) for e in ENTITIES})
    load_batches(wh, exports, validated=True)
    return row_counts(wh, [e.table for e in ENTITIES])


def upsert_collection(spark: SparkSession, source_dir: str, entity: Entity,
                      warehouse_root: str | None = None) -> DataFrame:
    """Merge one export into its table and return the published table."""
    wh = open_warehouse(spark, warehouse_root)
    load_batches(wh, read_exports(spark, source_dir, [entity]))
    return wh.read(entity.table).select(*storage_columns(entity.table))


def upsert_sessions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Sessions by session_id: start time and device flags from the first arrival, the rest from the last."""
    return upsert_collection(spark, source_dir, SESSIONS, warehouse_root)


def upsert_events(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Events by event_id: event_type from the first arrival, time and normalized details from the last."""
    return upsert_collection(spark, source_dir, EVENTS, warehouse_root)


def upsert_tickets(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Tickets by ticket_id: status, messages (JSON) and update time from the last arrival."""
    return upsert_collection(spark, source_dir, TICKETS, warehouse_root)


def upsert_recommendations(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Recommendations by user_id: the last arriving list and timestamp, whatever its age."""
    return upsert_collection(spark, source_dir, RECOMMENDATIONS, warehouse_root)


def upsert_moderation(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Reviews by review_id: content and integer rating from the first arrival, status and flags from the last."""
    return upsert_collection(spark, source_dir, REVIEWS, warehouse_root)


def stored_records(wh: Warehouse, entity: Entity) -> DataFrame:
    """(table_name, key_value, record): each stored row as one JSON object of all columns, with JSON
    columns as JSON values and times as UTC text to the microsecond."""
    def member(field: T.StructField):
        if field.name in entity.json_columns:
            return F.parse_json(field.name).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(field.name)
        return F.col(field.name)

    record = F.to_json(F.struct(*map(member, TABLE_SCHEMAS[entity.table].fields)), {"ignoreNullFields": "false"})
    return wh.read(entity.table).select(F.lit(entity.table).alias("table_name"), F.col(entity.key).alias("key_value"),
                                        record.alias("record"))


def snapshot_position(wh: Warehouse, snapshot: str) -> int | None:
    """Where the documents of a new snapshot begin, after those of all earlier ones; None if it was
    loaded before."""
    known = wh.read(SNAPSHOTS, SNAPSHOTS_SCHEMA).agg(
        F.coalesce(F.max("end_position"), F.lit(0)), F.count_if(F.col("snapshot") == snapshot)).first()
    return None if known[1] else known[0]


def changing_rows(wh: Warehouse, table: str, merged: DataFrame) -> DataFrame:
    """Those of a batch's merged rows, arriving last, that add a row to the stored table or change one."""
    stored, entity = wh.read(table), ENTITY_BY_TABLE[table]
    if stored is None:
        return merged
    values = F.struct(*entity.last_wins)
    old = stored.select(F.col(entity.key).alias("_stored_key"), values.alias("_stored"))
    return merged.join(old, F.col(entity.key) == F.col("_stored_key"), "left").where(
        F.col("_stored_key").isNull() | ~values.eqNullSafe(F.col("_stored"))).select(*merged.columns)


def load_snapshot(wh: Warehouse, snapshot: str, documents: dict[str, DataFrame], others: dict[str, DataFrame] | None = None) -> None:
    """Merge a whole snapshot, given as documents by table with their order in ``_seq`` (0 or more), unless
    one of this name was loaded before. All its documents arrive after those of earlier snapshots.

    Only rows that change a table are stored again, so a snapshot takes the room of what is new in it.
    Tables, the list of loaded snapshots and the frames in ``others`` are published together.
    """
    begin = snapshot_position(wh, snapshot)
    if begin is None:
        return
    merged = merged_batches(without_erased(wh, {
        t: rows.withColumn("_seq", F.col("_seq") + begin) for t, rows in documents.items()}))
    staged = wh.stage({**{t: changing_rows(wh, t, rows) for t, rows in merged.items()}, **(others or {})})
    ends = wh.spark.read.schema(POSITIONS_SCHEMA).parquet(*(staged[t] for t in merged)).agg(
        (F.coalesce(F.max(LAST_SEQ), F.lit(begin)) + 1).alias("end_position"))
    end = ends.select(F.lit(snapshot).alias("snapshot"), "end_position")
    staged |= wh.stage({SNAPSHOTS: wh.read(SNAPSHOTS, SNAPSHOTS_SCHEMA).unionByName(end)})
    wh.commit(staged, append=list(merged))


def load_staged_lines(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      snapshot: str | None = None) -> DataFrame:
    """Load the warehouse from a staged snapshot of JSON lines: valid documents are merged in line order,
    after those of earlier snapshots; the others go to the table ``quarantine`` with a reason. All tables
    are published together. Returns every stored row as a JSON record.

    A snapshot is loaded once. It is known by its name or, without one, by a digest of its lines.
    """
    wh = open_warehouse(spark, warehouse_root)
    too_long = F.when(F.char_length("doc_key") > SHORT_TEXT_LIMIT, "long_key")
    lines = materialize(classify_lines(read_export_lines(spark, source_dir)).withColumn(
        "reason", F.coalesce("reason", too_long)))
    if snapshot is None:
        line = F.xxhash64("line_no", "collection", "body").cast("decimal(20,0)")
        snapshot = "lines {} {}".format(*lines.agg(F.count("*"), F.sum(line)).first())
    accepted = lines.where("reason is null")
    load_snapshot(wh, snapshot, {
        e.table: document_fields(accepted.where(F.col("collection") == e.collection), e.collection) for e in ENTITIES
    }, {"quarantine": lines.where("reason is not null").select("line_no", "collection", "reason", "body")})
    return reduce(DataFrame.unionByName, (stored_records(wh, e) for e in ENTITIES))


def snapshot_spans(docs: DataFrame, first: dt.datetime, days: int) -> DataFrame:
    """The documents that some midnight's snapshot holds, with the snapshots that do: those numbered
    ``_since`` up to, but not including, ``_until``. Number 0 is taken at ``first``.

    A snapshot holds the version of each document that arrived last.
    """
    past = F.unix_micros("_extracted_at") - F.unix_micros(utc_timestamp(first))
    since = F.greatest(F.ceil(past / F.lit(86_400_000_000)), F.lit(0)).cast("int")
    newest = docs.withColumn("_since", since).where(F.col("_since") < days).groupBy("_id", "_since").agg(
        F.max_by(F.struct(*docs.columns), "_seq").alias("document"))
    in_order = Window.partitionBy("_id").orderBy("_since")
    earlier = F.max("document._seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    held = newest.withColumn("_earlier", earlier).where("_earlier is null or document._seq > _earlier")
    until = F.coalesce(F.lead("_since").over(in_order), F.lit(days))
    return held.withColumn("_until", until).select("document.*", "_since", "_until")


def snapshot_loads(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                   first: dt.datetime = dt.datetime(2024, 1, 2), days: int = 31) -> DataFrame:
    """Stage and merge a fresh snapshot of all collections every midnight (UTC), as the source stood then:
    of each document the version that arrived last. Returns the sessions after the last snapshot.

    Versions replaced between two snapshots leave no trace, and a key keeps its first-arrival values from
    the first snapshot that held it.
    """
    wh, staged = open_warehouse(spark, warehouse_root), Warehouse(spark, new_run_dir(spark, "snapshot"))
    versions = Warehouse(spark, new_run_dir(spark, "versions"))
    exports = read_exports(spark, source_dir)
    with short_lived_shuffles(spark):
        spans = versions.stage({e.table: snapshot_spans(exports[e.table], first, days) for e in ENTITIES})
        for n in range(days):
            current = {t: spark.read.parquet(path).where((F.col("_since") <= n) & (F.col("_until") > n)).drop("_since", "_until")
                       for t, path in spans.items()}
            assert_valid_keys({e.table: (current[e.table], e.key) for e in ENTITIES})
            write_snapshot(staged, {e.collection: current[e.table] for e in ENTITIES}, compression="lz4")
            staged.remove_expired()
            load_snapshot(wh, f"{first + dt.timedelta(days=n):%Y-%m-%d %H:%M}", {
                e.table: read_snapshot(spark, staged.root, e.collection) for e in ENTITIES})
        versions.remove_expired()
    return wh.read(SESSIONS.table).select(*storage_columns(SESSIONS.table))
