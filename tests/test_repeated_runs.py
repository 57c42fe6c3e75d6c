"""Loads, cleaning and streams that follow one another in the same place, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docmart.functions.json_values import is_single_json_value
from docmart.operators.graph import connected_components, pagerank
from docmart.operators.versions import with_previous
from docmart.plans.clean import clean_stored_tables, clean_tables
from docmart.plans.load import load_warehouse, open_warehouse
from docmart.plans.pipeline import clean_warehouse, warehouse_marts
from docmart.schemas import DOC_SCHEMAS
from docmart.session import new_run_dir
from docmart.streaming.jobs import (
    incremental_load, streaming_event_dedup, streaming_hourly_event_counts, streaming_open_tickets, streaming_session_merge,
)


def stored(spark, root, table="user_sessions"):
    return sorted(map(str, open_warehouse(spark, root).read(table).collect()))


def test_replayed_deliveries_keep_repairs(spark, sf_small):
    root = new_run_dir(spark, "test")
    load_warehouse(spark, sf_small, root)
    before = stored(spark, root)
    clean_stored_tables(open_warehouse(spark, root))
    repaired = stored(spark, root)
    assert repaired != before
    load_warehouse(spark, sf_small, root)
    assert stored(spark, root) == repaired


def test_loading_goes_on_after_deliveries_are_cleaned(spark, sf_small):
    root = new_run_dir(spark, "test")
    load_warehouse(spark, sf_small, root)
    before = stored(spark, root)
    clean_tables(spark, sf_small, root)
    load_warehouse(spark, sf_small, root)
    assert stored(spark, root) == before


def test_cleaning_between_loads_keeps_imputed_starts(spark, sf_small):
    got = clean_warehouse(spark, sf_small)
    assert got.count() == got.select("session_id").distinct().count() > 0
    marts = warehouse_marts(spark, sf_small)
    assert marts.agg(F.sum("session_count")).first()[0] == got.count()


def test_only_whole_json_values_count(spark):
    good = ['{"a":1}', "[1]", "1", '"x"', " null "]
    bad = ['{"a":1}] junk', "[1]]", "1,2", "{} {}", '1,"e":1', "", "x", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in rows.select(is_single_json_value(F.col("t")).alias("ok")).collect()] == (
        [True] * len(good) + [False] * len(bad))


def test_previous_delivery_follows_positions_not_extract_times(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [("k", 1, day), ("k", 2, day - dt.timedelta(days=3)), ("k", 3, day + dt.timedelta(days=1))]
    got = with_previous(spark.createDataFrame(rows, "k string, _seq long, _extracted_at timestamp"), "k", [])
    assert {r["_seq"]: r["prev_seq"] for r in got.collect()} == {1: None, 2: 1, 3: 2}


def test_graphs_without_edges_or_time_to_finish(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(path, max_rounds=1)


HOUR = dt.datetime(2024, 1, 2)


def land_events(spark, landing, *events):
    """One more file of events given as (position, extract hour, hour of the event)."""
    schema = DOC_SCHEMAS["event_docs"]
    at = lambda h: HOUR + dt.timedelta(hours=h)
    rows = [{f.name: None for f in schema.fields} | {
        "_id": str(s), "_seq": s, "_extracted_at": at(h), "event_id": f"e{s}", "timestamp": at(t)} for s, h, t in events]
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).coalesce(1).write.mode(
        "append").parquet(landing)


def test_late_and_split_landings_pass_once(spark):
    landing, root = new_run_dir(spark, "landing"), new_run_dir(spark, "test")
    land_events(spark, landing, (10, 9, 8), (10, 9, 8))
    assert streaming_event_dedup(spark, landing, root).count() == 1
    land_events(spark, landing, (1, 0, 0), (10, 9, 8), (11, 9, 8))
    assert sorted(r["_seq"] for r in streaming_event_dedup(spark, landing, root).collect()) == [1, 10, 11]


def test_hourly_counts_do_not_depend_on_files(spark):
    # By hour 5 events up to hour 4 are known, so the watermark is 2: window 1 is over, window 2 isn't.
    landing, root = new_run_dir(spark, "landing"), new_run_dir(spark, "test")
    land_events(spark, landing, (1, 4, 4), (2, 4, 1))
    assert streaming_hourly_event_counts(spark, landing, root).count() == 2
    land_events(spark, landing, (4, 5, 2), (3, 5, 1))
    land_events(spark, landing, (1, 4, 4), (5, 4, 1), (4, 5, 2))
    got = streaming_hourly_event_counts(spark, landing, root).collect()
    assert {((r["window_start"] - HOUR).seconds // 3600, r["events"]) for r in got} == {(4, 1), (1, 2), (2, 1)}


def test_streams_over_empty_folders_give_empty_tables(spark):
    empty = {}
    for name in ("session_docs", "ticket_docs", "event_docs"):
        empty[name] = new_run_dir(spark, "landing")
        spark.createDataFrame([], DOC_SCHEMAS[name]).write.parquet(empty[name])
    assert streaming_session_merge(spark, empty["session_docs"]).count() == 0
    assert streaming_open_tickets(spark, empty["ticket_docs"]).count() == 0
    assert streaming_event_dedup(spark, empty["event_docs"]).count() == 0
    assert streaming_hourly_event_counts(spark, empty["event_docs"]).count() == 0
    assert [r["row_count"] for r in incremental_load(spark, empty).collect()] == [0] * 5
