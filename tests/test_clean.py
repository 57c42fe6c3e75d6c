"""Cleaning jobs: SQL statements at sf0.01, plus hand-built edge cases for ties and NULLs."""

from __future__ import annotations

import datetime as dt

import pytest

from docmart.plans import clean, pipeline
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name,job", [("clean_sessions", clean.clean_sessions),
                                      ("dedup_recommendations", clean.dedup_recommendations)])
def test_cleaning_matches_sql(spark, sf_medium, name, job):
    assert assert_same(job(spark, sf_medium), load_sql("docmart.plans", name), sf_medium) > 0


def _session(seq, sid, start, end=None, pages=None, actions=None):
    return ("id", seq, dt.datetime(2024, 1, 2), sid, "u1", start, end, pages, "mobile", actions)


def test_drop_stale_keeps_ties_and_nulls(spark):
    t9, t10, t12 = (dt.datetime(2024, 1, 1, h) for h in (9, 10, 12))
    docs = spark.createDataFrame([
        _session(1, "s1", t9), _session(2, "s1", t10), _session(3, "s1", t10), _session(4, "s1", None),
        _session(5, None, t9), _session(6, None, t10),
        _session(7, "s2", None, t12),
        _session(8, "s3", None, None),
        _session(8, "s3", None, None),  # an exact redelivered copy
    ], DOC_SCHEMAS["session_docs"])
    out = {r["_seq"]: r for r in clean.clean_session_rows(docs).collect()}
    assert sorted(out) == [2, 3, 4, 5, 6, 7, 8]
    assert out[7]["start_time"] == dt.datetime(2024, 1, 1, 11)
    assert out[8]["start_time"] is None
    assert out[8]["pages_visited"] == [] and out[8]["actions"] == []
    again = clean.drop_stale(clean.clean_session_rows(docs), "session_id", "start_time")
    assert again.count() == 7


def test_clean_tables_logs_two_rows(spark, sf_small):
    rows = clean.clean_tables(spark, sf_small).orderBy("log_id").collect()
    assert [r["log_id"] for r in rows] == [1, 2]
    assert [r["table_name"] for r in rows] == ["user_sessions", "user_recommendations"]
    assert {r["transformation_status"] for r in rows} == {"CLEANED"}
    assert rows[0]["executed_at"] == rows[1]["executed_at"]
    expected = clean.clean_session_rows(spark.read.parquet(f"{sf_small}/session_docs.parquet")).count()
    assert rows[0]["rows_processed"] == expected


def test_full_run_counts(spark, sf_small):
    counts = {r["table_name"]: r["row_count"] for r in pipeline.full_run(spark, sf_small).collect()}
    assert counts["transform_log"] == 2
    assert counts["support_efficiency_mart"] == counts["support_tickets"]
    assert set(counts) == {"user_sessions", "event_logs", "support_tickets", "user_recommendations",
                           "moderation_queue", "transform_log", "user_activity_mart", "support_efficiency_mart"}
