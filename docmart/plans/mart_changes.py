"""Keeps the user activity mart current load by load, and publishes what each load changed in it.

A load takes back the old values of the sessions that it touches and adds their new ones, so only sums and
page counts of the users concerned are read, never all sessions. Sums and counts are stored as one part per
load; a user's current figures are the total of the parts.

Loads that are due together are worked out together: what is stored is read once for all of them, and running
totals over the loads give the mart's rows after each. Then they are published one after the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from docmart.functions.columns import DEVICE_FLAGS, device_label_of_row
from docmart.functions.timeparts import utc_timestamp
from docmart.operators.merge import FIRST_SEQ, LAST_SEQ, keyed_merge
from docmart.operators.validate import assert_valid_keys
from docmart.plans.load import open_warehouse, read_exports, stored_schema
from docmart.plans.marts import activity_sums, mart_values, page_visits, visit_rank
from docmart.plans.tables import session_rows
from docmart.schemas import SESSIONS
from docmart.session import new_run_dir, short_lived_shuffles
from docmart.sources.warehouse import Warehouse, path_exists

MART, SUMS, VISITS, CHANGES = "user_activity_mart", "activity_sums", "activity_visits", "activity_mart_changes"
GRAIN = ("user_id", *DEVICE_FLAGS)
VALUES = ("session_count", "total_session_time", "avg_pages_visited", "total_actions", "most_visited_page")
#: Number of the load, from 0; what was stored before the first one has BEFORE.
LOAD, BEFORE = "_load", -1


def _in_order(*by: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(LOAD)


def _so_far(*by: str) -> WindowSpec:
    return _in_order(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _same(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """``rows`` with or without an equal in ``others``; NULL equals NULL."""
    keys = others.select(*(F.col(c).alias(f"_other_{c}") for c in columns)).distinct()
    return rows.join(keys, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns)), how)


def _with_stored(wh: Warehouse, table: str, new: DataFrame) -> DataFrame:
    """What the loads add, together with the total of all loads before for the users concerned."""
    paths = wh.tables().get(table)
    if paths is None:
        return new
    parts = _same(wh.spark.read.schema(new.drop(LOAD).schema).parquet(*paths), new, ["user_id"], "left_semi")
    by = [c for c in parts.columns if c in (*GRAIN, "page")]
    total = parts.groupBy(*by).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in by))
    return new.unionByName(total.withColumn(LOAD, F.lit(BEFORE)))


def session_moves(merged: DataFrame) -> DataFrame:
    """The sessions that each load changed, as it found them (``_sign`` -1) and as it left them (1).
    ``merged`` has one row for each session and load."""
    so_far = _so_far(SESSIONS.key)
    now = F.struct(
        F.min_by(F.struct(*SESSIONS.first_wins), F.struct(FIRST_SEQ, LOAD)).over(so_far).alias("first"),
        F.max_by(F.struct(*SESSIONS.last_wins), F.struct(F.col(LAST_SEQ), -F.col(LOAD))).over(so_far).alias("last"))
    states = merged.select(SESSIONS.key, LOAD, now.alias("now")).withColumn("was", F.lag("now").over(_in_order(SESSIONS.key)))
    sides = F.array(*(F.struct(F.lit(sign).alias("_sign"), F.col(side).alias("session")) for sign, side in ((-1, "was"), (1, "now"))))
    changed = states.where((F.col(LOAD) > BEFORE) & ~F.col("was").eqNullSafe(F.col("now")))
    return changed.select(LOAD, F.explode(sides).alias("side")).where("side.session is not null").select(
        LOAD, "side._sign", "side.session.first.*", "side.session.last.*")


def top_pages(visits: DataFrame) -> DataFrame:
    """Each user's most visited page, with the load since which it is that; ``visits`` says how the loads
    changed the count of each page."""
    pages = _in_order("user_id", "page")
    counts = visits.select("user_id", "page", LOAD, F.sum("visits").over(_so_far("user_id", "page")).alias("visits"))
    # A count that never falls later can stand for good, as higher ones outrank it. Others hold until the next.
    fewest_later = F.min("visits").over(pages.rowsBetween(1, Window.unboundedFollowing))
    held = counts.select(
        "user_id", LOAD, F.when(F.col("visits") > 0, visit_rank()).alias("rank"),
        F.coalesce(fewest_later < F.col("visits"), F.lit(False)).alias("falls"), F.lead(LOAD).over(pages).alias("next"))
    loads = F.when(F.col("falls"), F.sequence(F.col(LOAD), F.col("next") - 1)).otherwise(F.array(LOAD))
    best = held.select("user_id", "falls", "rank", F.explode(loads).alias(LOAD)).groupBy("user_id", LOAD).agg(
        F.min(F.when(F.col("falls"), F.col("rank"))).alias("passing"), F.min(F.when(~F.col("falls"), F.col("rank"))).alias("lasting"))
    top = F.least(F.col("passing"), F.min("lasting").over(_so_far("user_id")))
    steps = best.select("user_id", LOAD, top["page"].alias("most_visited_page"))
    return steps.withColumn("_was", F.lag("most_visited_page").over(_in_order("user_id"))).where(
        "not most_visited_page <=> _was").drop("_was")


def mart_changes(sums: DataFrame, pages: DataFrame) -> DataFrame:
    """The mart rows that each load added, changed or removed, from what the loads add to the sums and from
    the most visited pages."""
    added = [c for c in sums.columns if c not in (*GRAIN, LOAD)]
    totals = sums.select(*GRAIN, LOAD, F.struct(*(F.sum(c).over(_so_far(*GRAIN)).alias(c) for c in added)).alias("sums"))
    turns = sums.select(*GRAIN).distinct().join(pages, "user_id").select(*GRAIN, LOAD, F.struct("most_visited_page").alias("top"))
    # Rows of one load see each other, so a row's sums and page are those after the load.
    until_now = _in_order(*GRAIN).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest: list[Column] = [F.last(c, ignorenulls=True).over(until_now).alias(c) for c in ("sums", "top")]
    steps = totals.unionByName(turns, allowMissingColumns=True).select(*GRAIN, LOAD, *latest).dropDuplicates([*GRAIN, LOAD])
    rows = mart_values(steps.select(*GRAIN, LOAD, "sums.*", "top.most_visited_page"), by=[LOAD])
    sides = rows.withColumn("now", F.when(F.col("session_count") > 0, F.struct(*VALUES))).withColumn(
        "was", F.lag("now").over(_in_order(*GRAIN)))
    was, now = F.col("was"), F.col("now")
    change = F.when(was.isNull() & now.isNotNull(), "added").when(was.isNotNull() & now.isNull(), "removed").when(
        ~was.eqNullSafe(now), "changed")
    return sides.withColumn("change", change).where((F.col(LOAD) > BEFORE) & F.col("change").isNotNull()).select(
        LOAD, *GRAIN, "change", *(now[v].alias(v) for v in VALUES))


def apply_loads(wh: Warehouse, deliveries: DataFrame, days: Sequence[dt.date]) -> None:
    """Merge loads of session deliveries, one for each of ``days`` and numbered in ``_load``, into the stored
    sessions and bring the activity mart up to date after each. Sessions, mart and the rows of
    ``activity_mart_changes`` for a day are published together."""
    spark, interim = wh.spark, Warehouse(wh.spark, new_run_dir(wh.spark, "interim"))

    def kept(folder: Warehouse, frames: dict[str, DataFrame]) -> tuple[dict[str, str], list[DataFrame]]:
        paths = folder.stage(frames, partition_by={name: [LOAD] for name in frames})
        return paths, [spark.read.schema(df.schema).parquet(paths[name]) for name, df in frames.items()]

    assert_valid_keys({SESSIONS.table: (deliveries, SESSIONS.key)})
    stored = stored_schema(SESSIONS.table)
    rows = session_rows(deliveries, LOAD).withColumns({FIRST_SEQ: F.col("_seq"), LAST_SEQ: F.col("_seq")})
    _, [merged] = kept(interim, {"merged": keyed_merge(rows, [SESSIONS.key, LOAD], SESSIONS.first_wins, SESSIONS.last_wins)})
    before = _same(wh.read(SESSIONS.table, stored), merged, [SESSIONS.key], "left_semi").withColumn(LOAD, F.lit(BEFORE))
    _, [moves] = kept(interim, {"moves": session_moves(merged.unionByName(before) if SESSIONS.table in wh.tables() else merged)})
    # These are written once, in a folder for each load that becomes a part of its table.
    parts, [sums, visits] = kept(wh, {SUMS: activity_sums(moves, F.col("_sign"), [LOAD]),
                                      VISITS: page_visits(moves, F.col("_sign"), [LOAD]).where("visits != 0")})
    _, [changes] = kept(interim, {"changes": mart_changes(_with_stored(wh, SUMS, sums), top_pages(_with_stored(wh, VISITS, visits)))})

    for n, day in enumerate(days):
        new, sessions = (df.where(F.col(LOAD) == n).drop(LOAD) for df in (changes, merged))
        current = new.where("change != 'removed'").select("user_id", *VALUES, device_label_of_row().alias("primary_device"), *DEVICE_FLAGS)
        unchanged = _same(wh.read(MART, current.schema), new, GRAIN, "left_anti")
        staged = wh.stage({
            SESSIONS.table: sessions.select(*stored.names), CHANGES: new.select(F.lit(day).alias("day"), "*"), MART: unchanged.unionByName(current)})
        of_load = {table: f"{path}/{LOAD}={n}" for table, path in parts.items()}
        staged |= {table: path for table, path in of_load.items() if path_exists(spark, path)}
        wh.commit(staged, append=[SESSIONS.table, SUMS, VISITS, CHANGES])
    interim.remove_expired()


def activity_mart_changes(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                          first_day: dt.date = dt.date(2024, 1, 1), days: int = 31) -> DataFrame:
    """Load the session export day by day (UTC days of extraction, midnight closing a day); returns every
    mart row that a day added, changed or removed, with its values at the end of that day."""
    wh = open_warehouse(spark, warehouse_root)
    docs = read_exports(spark, source_dir, [SESSIONS])[SESSIONS.table]
    first_close, last_close = (utc_timestamp(dt.datetime.combine(first_day, dt.time()) + dt.timedelta(days=n)) for n in (1, days))
    # The first load also brings what was extracted before.
    late = F.ceil((F.unix_micros("_extracted_at") - F.unix_micros(first_close)) / F.lit(86_400_000_000))
    loads = docs.where(F.col("_extracted_at") <= last_close).withColumn(LOAD, F.greatest(late, F.lit(0)).cast("int"))
    with short_lived_shuffles(spark):
        apply_loads(wh, loads, [first_day + dt.timedelta(days=n) for n in range(days)])
    return spark.read.parquet(*wh.tables()[CHANGES])
