"""Quality reports and staged JSON: SQL statements, brute force over the files, and round trips."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from docmart.plans import quality
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same

SQL_CASES = ["check_constraints", "duplicate_key_check", "ingest_summary", "hourly_load_volume",
             "late_arrival_report", "session_changes", "list_column_profile"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_quality_matches_sql(spark, sf_medium, name):
    n = assert_same(getattr(quality, name)(spark, sf_medium), load_sql("docmart.plans", name), sf_medium)
    assert n > 0


def test_check_constraints_has_fifteen_rows(spark, sf_small):
    rows = quality.check_constraints(spark, sf_small).collect()
    assert len(rows) == 15 and {r["rule"] for r in rows} == {"null_key", "long_key", "long_value"}


def test_table_profile_matches_files(spark, sf_small):
    got = {(r["table_name"], r["column_name"]): r for r in quality.table_profile(spark, sf_small).collect()}
    for table in quality.PROFILED_TABLES:
        t = pq.read_table(f"{sf_small}/{table}.parquet")
        for i, name in enumerate(t.column_names):
            r = got[(table, name)]
            assert r["position"] == i + 1
            assert r["null_count"] == t.column(name).null_count
            assert r["row_count"] == t.num_rows
    assert got[("ticket_docs", "messages")]["data_type"] == \
        "array<struct<sender:string,message:string,timestamp:string>>"


def _leaves(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield from _leaves(v, path)
        else:
            yield path, v


def test_list_column_profile_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    # Made-up sessions: NULL, empty, NULL-holding and repeating lists, and an exact copy.
    pages = [None, [], [None], ["/a", "/a"], ["/a", None, "/b"], ["/a", None, "/b"]]
    actions = [["login"], [], None, ["login", "logout"], ["login"], ["login"]]
    seqs = [1, 2, 3, 4, 5, 5]
    rows = [(f"x{s}", s, t0, f"s{s}", "u1", t0, t0, p, "mobile", a) for s, p, a in zip(seqs, pages, actions)]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["session_docs"]).write.parquet(f"{source}/session_docs.parquet")
    for t in ("recommendation_docs", "review_docs"):
        spark.createDataFrame([], DOC_SCHEMAS[t]).write.parquet(f"{source}/{t}.parquet")
    got = {tuple(r) for r in quality.list_column_profile(spark, source).collect()}
    assert got == {
        ("session_docs", "pages_visited", 5, 1, 1, 2, 1, 1.5),
        ("session_docs", "actions", 5, 1, 1, 0, 0, 1.0),
        ("recommendation_docs", "recommended_products", 0, 0, 0, 0, 0, None),
        ("review_docs", "flags", 0, 0, 0, 0, 0, None),
    }
    assert_same(quality.list_column_profile(spark, source), load_sql("docmart.plans", "list_column_profile"), source)
