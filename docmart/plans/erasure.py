"""Erasing a user from the stored tables for good.

The user's rows go, and so do the files that held them. The user's id and the keys of the removed rows
are remembered beside the tables, and every later load leaves out deliveries that match them, so neither
new versions nor replays of old ones bring a row back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.timeparts import utc_timestamp
from docmart.plans.load import (
    ERASED_KEYS, ERASED_KEYS_SCHEMA, ERASED_USERS, ERASED_USERS_SCHEMA, create_tables_if_absent, load_batches,
    open_warehouse, read_exports, row_counts, stored_schema,
)
from docmart.schemas import ENTITIES
from docmart.session import materialize
from docmart.sources.warehouse import Warehouse

USER_TABLES = {e.table: e.key for e in ENTITIES if "user_id" in e.columns}


def erase(wh: Warehouse, user_id: str) -> tuple[DataFrame, list[str]]:
    """Remove every stored row of ``user_id``; returns (table_name, key_value) of the removed rows, and the
    folders that still hold them.

    The tables and the list of what was erased switch together, so a stop at any moment leaves the user
    either untouched or erased. Folders that this object wrote are deleted at once. Those of earlier runs
    are returned: their removal is up to whoever keeps the storage, and the erasure is complete only then.
    """
    tables = {t: key for t, key in USER_TABLES.items() if t in wh.tables()}
    is_user = F.col("user_id").eqNullSafe(F.lit(user_id))
    none = wh.spark.createDataFrame([], ERASED_KEYS_SCHEMA)
    removed = materialize(reduce(DataFrame.unionByName, (
        wh.read(t).where(is_user).select(F.lit(t).alias("table_name"), F.col(key).alias("key_value"))
        for t, key in tables.items()), none))
    users = wh.spark.createDataFrame([(user_id,)], ERASED_USERS_SCHEMA)
    before = {p for t in tables for p in wh.tables()[t]}
    wh.publish({t: wh.read(t, stored_schema(t)).where(~is_user) for t in tables} | {
        ERASED_KEYS: wh.read(ERASED_KEYS, ERASED_KEYS_SCHEMA).union(removed).distinct(),
        ERASED_USERS: wh.read(ERASED_USERS, ERASED_USERS_SCHEMA).union(users).distinct()})
    return removed, sorted(before - set(wh.remove_expired()))


def erase_user(spark: SparkSession, source_dir: str, warehouse_root: str | None = None, user_id: str = "user_1",
               erase_at: dt.datetime = dt.datetime(2024, 1, 16)) -> DataFrame:
    """Load what was extracted up to ``erase_at`` (UTC), erase a user, then load the rest.

    Returns per table the rows that the erasure removed and those stored at the end.
    """
    wh = open_warehouse(spark, warehouse_root)
    exports = read_exports(spark, source_dir)
    early = F.col("_extracted_at") <= utc_timestamp(erase_at)
    load_batches(wh, {t: rows.where(early) for t, rows in exports.items()})
    removed, _ = erase(wh, user_id)
    load_batches(wh, {t: rows.where(~early) for t, rows in exports.items()})
    create_tables_if_absent(wh, list(exports))
    erased = removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("erased_rows"))
    return row_counts(wh, list(exports)).join(erased, "table_name", "left").select(
        "table_name", F.coalesce("erased_rows", F.lit(0)).alias("erased_rows"), "row_count")
