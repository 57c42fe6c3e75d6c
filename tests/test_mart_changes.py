"""Daily changes of the activity mart against full rebuilds."""

from __future__ import annotations

import datetime as dt
import random

from docmart.functions.columns import DEVICE_FLAGS
from docmart.plans import mart_changes
from docmart.plans.load import open_warehouse
from docmart.plans.mart_changes import GRAIN, VALUES, activity_mart_changes
from docmart.plans.marts import activity_sums, mart_rows, page_visits, user_activity
from docmart.plans.tables import merge_deliveries
from docmart.schemas import SESSIONS, USER_ACTIVITY_MART_SCHEMA
from docmart.sources.documents import read_documents


def test_changes_lead_to_every_days_mart(spark, sf_small, tmp_path):
    days, root = 4, str(tmp_path / "wh")
    changes = activity_mart_changes(spark, sf_small, root, days=days).collect()
    docs, mart = read_documents(spark, sf_small, "session_docs"), {}
    for n in range(days):
        day = dt.date(2024, 1, 1 + n)
        for r in (r for r in changes if r.day == day):
            key, values = tuple(r[c] for c in GRAIN), tuple(r[c] for c in VALUES)
            assert (key in mart) == (r.change != "added") and mart.get(key) != values
            if r.change == "removed":
                assert set(values) == {None} and mart.pop(key)
            else:
                mart[key] = values
        seen = merge_deliveries(SESSIONS, docs.where(f"session_id is not null and _extracted_at <= timestamp'2024-01-{n + 2:02} 00:00:00'"))
        full = mart_rows(activity_sums(seen), page_visits(seen)).collect()
        assert mart == {tuple(r[c] for c in GRAIN): tuple(r[c] for c in VALUES) for r in full}
    stored = open_warehouse(spark, root).read("user_activity_mart", USER_ACTIVITY_MART_SCHEMA)
    assert sorted(map(str, stored.collect())) == sorted(map(str, user_activity(seen).collect()))
    assert {r.change for r in changes} >= {"added", "changed"} and len(DEVICE_FLAGS) == 4


def made_up_export(spark, folder, days):
    """Sessions made up for the test: few pages, delivered again and again with other users and pages, so
    that page counts rise and fall. Returns the deliveries."""
    some, first = random.Random(5), dt.datetime(2024, 1, 1, 12)
    rows = [(f"d{n}", n, first + dt.timedelta(days=n * days // 90), f"s{some.randrange(25)}", some.choice([*"abcdefgh", None]),
             first, first + dt.timedelta(minutes=some.randrange(90)), some.choices(["/a", "/b", "/c", None], k=some.randrange(5)),
             some.choice(["mobile", "desktop"]), ["login"] * some.randrange(3)) for n in range(90)]
    spark.createDataFrame(rows, "_id string, _seq long, _extracted_at timestamp, session_id string, user_id string, start_time timestamp, "
                          "end_time timestamp, pages_visited array<string>, device string, actions array<string>"
                          ).write.parquet(f"{folder}/session_docs.parquet")
    return read_documents(spark, folder, "session_docs")


def test_changes_follow_counts_that_fall_and_go_on_from_stored_loads(spark, tmp_path):
    days, source, root = 6, str(tmp_path / "in"), str(tmp_path / "wh")
    docs = made_up_export(spark, source, days)
    together = activity_mart_changes(spark, source, str(tmp_path / "together"), days=days).collect()
    activity_mart_changes(spark, source, root, days=2)
    in_turn = activity_mart_changes(spark, source, root, first_day=dt.date(2024, 1, 3), days=days - 2).collect()
    assert sorted(map(str, together)) == sorted(map(str, in_turn))
    mart = {}
    for n in range(days):
        for r in (r for r in together if r.day == dt.date(2024, 1, 1 + n)):
            mart[tuple(r[c] for c in GRAIN)] = tuple(r[c] for c in VALUES)
        seen = merge_deliveries(SESSIONS, docs.where(f"_extracted_at <= timestamp'2024-01-{n + 2:02} 00:00:00'"))
        full = mart_rows(activity_sums(seen), page_visits(seen)).collect()
        assert {k: v for k, v in mart.items() if v[0]} == {tuple(r[c] for c in GRAIN): tuple(r[c] for c in VALUES) for r in full}
    assert {r.change for r in together} == {"added", "changed", "removed"}


def test_loads_due_together_count_visits_once(spark, tmp_path, monkeypatch):
    made_up_export(spark, str(tmp_path / "in"), 3)
    counted = []
    monkeypatch.setattr(mart_changes, "page_visits", lambda *args: counted.append(args) or page_visits(*args))
    activity_mart_changes(spark, str(tmp_path / "in"), str(tmp_path / "wh"), days=3)
    assert len(counted) == 1
