"""Appending loads, compaction, load files, staged loads and the history of the marts. Rows and lines
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docmart.plans import history, load, tickets, upkeep
from docmart.plans.clean import clean_stored_tables
from docmart.plans.load import load_batches, open_warehouse
from docmart.schemas import DOC_SCHEMAS, EXPORT_LINES_SCHEMA, TABLE_SCHEMAS
from docmart.session import new_run_dir
from docmart.sources.warehouse import Warehouse, path_exists
from docmart.sql_text import load_sql
from tests.oracle import assert_same

DAY = dt.datetime(2024, 1, 5)


def sessions(spark, *rows):
    """Deliveries given as (position, session, user, hour of start or None)."""
    at = lambda h: None if h is None else DAY + dt.timedelta(hours=h)
    return spark.createDataFrame([(str(s), s, DAY, key, user, at(h), at(12), None, "mobile", None)
                                  for s, key, user, h in rows], DOC_SCHEMAS["session_docs"])


def stored(wh):
    return {r["session_id"]: (r["user_id"], r["start_time"] and r["start_time"].hour)
            for r in wh.read("user_sessions").collect()}


def test_a_load_writes_only_its_own_rows(spark):
    wh = open_warehouse(spark, new_run_dir(spark, "test"))
    load_batches(wh, {"user_sessions": sessions(spark, (2, "a", "u2", 2), (3, "b", "u3", 3))})
    load_batches(wh, {"user_sessions": sessions(spark, (4, "a", "u4", 4), (1, "b", "u1", 1))})
    old, new = wh.tables()["user_sessions"]
    assert spark.read.parquet(old).count() == spark.read.parquet(new).count() == 2
    assert stored(wh) == stored(Warehouse(spark, wh.root)) == {"a": ("u4", 2), "b": ("u3", 1)}


def test_repairs_outlast_replays_appended_later(spark):
    wh = open_warehouse(spark, new_run_dir(spark, "test"))
    rows = sessions(spark, (1, "a", "u1", None))
    load.create_tables_if_absent(wh)
    load_batches(wh, {"user_sessions": rows})
    clean_stored_tables(wh)
    load_batches(wh, {"user_sessions": rows})
    load_batches(wh, {"user_sessions": sessions(spark, (2, "a", "u2", 5))})
    assert stored(wh) == {"a": ("u2", 11)}


def test_compaction_keeps_rows_and_removes_only_its_own_expired_folders(spark):
    root = new_run_dir(spark, "test")
    load_batches(open_warehouse(spark, root), {"user_sessions": sessions(spark, (1, "a", "u1", 1))})
    wh = open_warehouse(spark, root)
    load_batches(wh, {"user_sessions": sessions(spark, (2, "a", "u2", 2), (3, "b", None, 3))})
    before, (earlier_run, own) = stored(wh), wh.tables()["user_sessions"]
    assert upkeep.compact(wh) == ["user_sessions"] and upkeep.compact(wh) == []
    assert stored(wh) == before and len(wh.tables()["user_sessions"]) == 1
    assert path_exists(spark, earlier_run) and not path_exists(spark, own)
    counts = upkeep.stored_row_counts(wh, ["user_sessions"]).first()
    assert (counts["row_count"], counts["stored_rows"]) == (2, 2)
    load_batches(wh, {"user_sessions": sessions(spark, (4, "b", "u4", 4))})
    assert stored(wh)["b"] == ("u4", 3)


def test_copy_lines_escape_what_ends_values(spark):
    row = ("a\tb\\", None, DAY, None, ['x"\\', None, "", "NULL"], True, False, None, False, [])
    schema = TABLE_SCHEMAS["user_sessions"]
    line = spark.createDataFrame([row], schema).select(upkeep.copy_line(schema)).first()[0]
    assert line.split("\t") == ["a\\tb\\\\", "\\N", "2024-01-05 00:00:00.000000+00", "\\N",
                                '{"x\\\\"\\\\\\\\",NULL,"","NULL"}', "t", "f", "\\N", "f", "{}"]


def test_load_files_hold_every_merged_row(spark, sf_small):
    root = new_run_dir(spark, "test")
    lines = upkeep.bulk_load_files(spark, sf_small, root)
    for table, (folder,) in Warehouse(spark, root).tables().items():
        if table.endswith("_copy"):
            assert spark.read.text(folder).count() == lines.where(F.col("table_name") == table[:-5]).count() > 0


def staged(spark, *lines):
    folder = new_run_dir(spark, "staged-test")
    rows = [(i, collection, body) for i, (collection, body) in enumerate(lines)]
    spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).write.parquet(f"{folder}/export_lines.parquet")
    return folder


def test_staged_lines_are_merged_or_quarantined(spark):
    folder, root = staged(
        spark, ("EventLogs", '{"event_id":"e1","event_type":"click","timestamp":"2024-01-05 01:02:03.5","details":{"a":1}}'),
        ("EventLogs", '{"event_id":"e1","event_type":"view","timestamp":"2024-01-05T01:02:03","details":"[1]"}'),
        ("EventLogs", '{"event_id":"%s"}' % ("x" * 51)), ("EventLogs", "{"),
        ("UserRecommendations", '{"user_id":"u1","recommended_products":["p",null],"more":1}')), new_run_dir(spark, "test")
    got = {r["key_value"]: json.loads(r["record"]) for r in load.load_staged_lines(spark, folder, root).collect()}
    assert got == {"e1": {"event_id": "e1", "timestamp": None, "event_type": "click", "details": [1]},
                   "u1": {"user_id": "u1", "recommended_products": ["p", None], "last_updated": None}}
    rejected = Warehouse(spark, root).read("quarantine").collect()
    assert {(r["line_no"], r["reason"]) for r in rejected} == {(2, "long_key"), (3, "malformed")}


@pytest.mark.parametrize("name,job", [("daily_mart_history", history.daily_mart_history),
                                      ("session_before_ticket", tickets.session_before_ticket)])
def test_same_rows_as_sql(spark, sf_small, name, job):
    assert assert_same(job(spark, sf_small), load_sql("docmart.plans", name), sf_small) > 0
