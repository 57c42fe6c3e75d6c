"""Hand-derived expectations for coercion, device flags, merges and both marts, on built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from docmart.functions.columns import one_hot_device
from docmart.functions.json_values import json_int_or_zero, normalize_json_value
from docmart.plans import marts
from docmart.plans.tables import merge_deliveries
from docmart.schemas import DOC_SCHEMAS, EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS

DETAILS = [
    ('"/home"', '"/home"'), ('"123"', '"123"'), ('"{bad}"', '"{bad}"'), ('"{\\"k\\": 1}"', '{"k":1}'),
    ('"\\t[1]\\t"', "[1]"), ('""', '""'), (None, None), ("null", None), ("123", "123"), ("true", "true"),
    ("[]", "[]"), ('{"b": 1.50, "a": 2}', '{"a":2,"b":1.5}'), ('"{\\"a\\":1} {\\"b\\":2}"', '"{\\"a\\":1} {\\"b\\":2}"'),
]


@pytest.mark.parametrize("text,expected", DETAILS)
def test_details_normalization(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(normalize_json_value(F.col("d"))).first()[0]
    if expected is None:
        assert got is None
    else:
        assert json.loads(got) == json.loads(expected)


RATINGS = [("4", 4), ("4.7", 4), ('"4"', 4), ('"4.7"', 0), ('"n/a"', 0), (None, 0), ("true", 1), ("false", 0),
           ("9", 9), ('" 5 "', 5), ("-4.7", -4), ("null", 0), ("99999999999", 0), ('"+3"', 3), ('"1_0"', 0)]


@pytest.mark.parametrize("text,expected", RATINGS)
def test_rating_coercion(spark, text, expected):
    assert spark.createDataFrame([(text,)], "r string").select(json_int_or_zero(F.col("r"))).first()[0] == expected


def test_device_flags(spark):
    rows = spark.createDataFrame([("mobile",), ("other",), ("Mobile",), ("tv",), (None,), (" desktop",)], "device string")
    got = [tuple(r) for r in rows.select(*one_hot_device(F.col("device"))).collect()]
    assert got == [(True, False, False, False), (False, False, False, True)] + [(False,) * 4] * 4


T0 = dt.datetime(2024, 1, 3)


def _at(hours, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def test_merge_column_rules(spark):
    sessions = spark.createDataFrame([
        ("a", 1, T0, "s1", "u1", _at(10), _at(10, 30), ["/a"], "mobile", ["x"]),
        ("b", 2, T0, "s1", "u2", _at(11), _at(11, 45), None, "tablet", ["y"]),
        ("c", 3, T0, "s2", "u1", None, _at(12), [], "tv", []),
        ("d", 4, T0, "s2", "u1", _at(9), _at(13), ["/b"], "mobile", []),
    ], DOC_SCHEMAS["session_docs"])
    got = {r["session_id"]: r for r in merge_deliveries(SESSIONS, sessions).collect()}
    s1 = got["s1"]
    assert (s1["user_id"], s1["start_time"], s1["end_time"], s1["device_mobile"], s1["pages_visited"]) == \
        ("u2", _at(10), _at(11, 45), True, None)
    assert got["s2"]["start_time"] is None and got["s2"]["device_mobile"] is False

    events = spark.createDataFrame([("a", 1, T0, "e1", _at(1), "click", '"/a"'), ("b", 2, T0, "e1", _at(2), "view", '"/b"')],
                                   DOC_SCHEMAS["event_docs"])
    e1 = merge_deliveries(EVENTS, events).first()
    assert (e1["timestamp"], e1["event_type"], e1["details"]) == (_at(2), "click", '"/b"')

    msgs = [("user", "hi", "2024-01-03 10:00:00")]
    tickets = spark.createDataFrame([
        ("a", 1, T0, "t1", "u1", "open", "payment", msgs, _at(1), _at(2)),
        ("b", 2, T0, "t1", "u2", "closed", "return", msgs + [("support", "ok", None)], _at(3), _at(4)),
    ], DOC_SCHEMAS["ticket_docs"])
    t1 = merge_deliveries(TICKETS, tickets).first()
    assert (t1["user_id"], t1["status"], t1["issue_type"], len(t1["messages"]), t1["created_at"]) == \
        ("u1", "closed", "payment", 2, _at(1))

    recs = spark.createDataFrame([("a", 1, T0, "u1", ["p1"], dt.datetime(2024, 1, 5)),
                                  ("b", 2, T0, "u1", ["p2"], dt.datetime(2024, 1, 2))], DOC_SCHEMAS["recommendation_docs"])
    r1 = merge_deliveries(RECOMMENDATIONS, recs).first()
    assert (r1["recommended_products"], r1["last_updated"]) == (["p2"], dt.datetime(2024, 1, 2))

    reviews = spark.createDataFrame([
        ("a", 1, T0, "r1", "u1", "p1", "", "5", "pending", [], _at(1)),
        ("b", 2, T0, "r1", "u2", "p2", "text", "1", "flagged", ["spam"], _at(2)),
    ], DOC_SCHEMAS["review_docs"])
    m1 = merge_deliveries(REVIEWS, reviews).first()
    assert (m1["user_id"], m1["review_text"], m1["rating"], m1["moderation_status"], m1["flags"]) == \
        ("u1", None, 5, "flagged", ["spam"])


def _flags(device):
    return tuple(device == c for c in ("mobile", "desktop", "tablet", "other"))


def test_activity_mart_example(spark):
    def s(user, device, seconds, pages, actions):
        end = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
        return ("x", user, T0, end, pages, *_flags(device), actions)

    rows = [
        s("u1", "mobile", 50, ["/a", "/a", "/b"], ["x"]),
        s("u1", "mobile", 40, [], []),
        s("u1", "mobile", 60, ["/b", "/c"], ["x", "y"]),
        s("u1", "desktop", 600, ["/b"], []),
        s("u2", "other", 60, ["/z", "/y"], ["x"]),
        s("u2", "tv", None, [], None),
        s("u3", "tablet", 29, [], ["x"]),
    ]
    schema = ("session_id string, user_id string, start_time timestamp, end_time timestamp, pages_visited array<string>, "
              "device_mobile boolean, device_desktop boolean, device_tablet boolean, device_other boolean, "
              "actions array<string>")
    got = {tuple(r) for r in marts.user_activity(spark.createDataFrame(rows, schema)).collect()}
    d = decimal.Decimal
    # The 'other' flag and the all-false flags of 'tv' are two groups with the same label.
    assert got == {
        ("u1", 3, 3, d("2.50"), 3, "/b", "mobile"),
        ("u1", 1, 10, d("1.00"), None, "/b", "desktop"),
        ("u2", 1, 1, d("2.00"), 1, "/y", "other"),
        ("u2", 1, None, None, None, "/y", "other"),
        ("u3", 1, 0, None, 1, None, "tablet"),
    }


def test_activity_mart_average_rounds_once(spark):
    rows = [("x", "u1", T0, T0, ["/a"], True, False, False, False, [])] * 200 + \
           [("x", "u1", T0, T0, ["/a", "/b"], True, False, False, False, [])]
    schema = ("session_id string, user_id string, start_time timestamp, end_time timestamp, pages_visited array<string>, "
              "device_mobile boolean, device_desktop boolean, device_tablet boolean, device_other boolean, "
              "actions array<string>")
    assert marts.user_activity(spark.createDataFrame(rows, schema)).first()["avg_pages_visited"] == decimal.Decimal("1.00")


def test_support_mart_example(spark):
    def t(status, created, delta):
        updated = None if delta is None else created + delta
        return ("t", "u", "payment", status, None, created, updated)

    rows = [
        t("open", dt.datetime(2024, 1, 30, 23), dt.timedelta(minutes=90)),
        t("pending", dt.datetime(2024, 1, 31, 23), dt.timedelta(seconds=18)),
        t("closed", dt.datetime(2024, 1, 1), dt.timedelta(seconds=17.999999)),
        t("resolved", dt.datetime(2024, 2, 2, 12), dt.timedelta(seconds=-18)),
        t(None, dt.datetime(2024, 1, 1), None),
    ]
    schema = ("ticket_id string, user_id string, issue_type string, status string, messages string, "
              "created_at timestamp, updated_at timestamp")
    got = [(r["resolution_time_hours"], r["is_open"], r["days_created"])
           for r in marts.support_efficiency(spark.createDataFrame(rows, schema)).collect()]
    d = decimal.Decimal
    assert got == [(d("1.50"), True, 1), (d("0.01"), True, 0), (d("0.00"), False, 31), (d("-0.01"), False, -1),
                   (None, None, 31)]


def test_load_creates_tables_and_skips_absent_exports(spark, sf_small, tmp_path):
    import shutil

    from docmart.plans import load
    from docmart.sources.warehouse import Warehouse

    source = tmp_path / "exports"
    source.mkdir()
    shutil.copy(f"{sf_small}/session_docs.parquet", source / "session_docs.parquet")
    root = str(tmp_path / "warehouse")
    counts = {r["table_name"]: r["row_count"] for r in load.load_warehouse(spark, str(source), root).collect()}
    assert counts["user_sessions"] > 0
    assert all(counts[t] == 0 for t in ("event_logs", "support_tickets", "user_recommendations", "moderation_queue"))
    again = {r["table_name"]: r["row_count"] for r in load.load_warehouse(spark, str(source), root).collect()}
    assert again == counts
    assert load.create_tables_if_absent(Warehouse(spark, root)) == ["transform_log", "user_activity_mart",
                                                                    "support_efficiency_mart"]


def test_ingest_time_is_insert_only(spark):
    from docmart.operators.merge import upsert
    from docmart.plans.load import stamp_ingest_time

    first = stamp_ingest_time(spark.createDataFrame([("k1", "a", 1)], "key string, v string, _seq long"),
                              dt.datetime(2024, 1, 1, 1))
    stored = upsert(None, first, "key", ["ingested_at"], ["v"])
    second = stamp_ingest_time(spark.createDataFrame([("k1", "b", 2), ("k2", "c", 3)], "key string, v string, _seq long"),
                               dt.datetime(2024, 1, 1, 2))
    got = {r["key"]: (r["ingested_at"], r["v"]) for r in upsert(stored, second, "key", ["ingested_at"], ["v"]).collect()}
    assert got == {"k1": (dt.datetime(2024, 1, 1, 1), "b"), "k2": (dt.datetime(2024, 1, 1, 2), "c")}
