"""Session analytics against plain SQL statements (sf0.01), and the approximate ones against their bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from docmart.plans import sessions
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same, sql_rows

EXACT = [
    "daily_active_users", "session_duration_by_device", "funnel_conversion", "cart_abandonment",
    "page_frequency", "approx_top_pages", "page_transitions", "search_terms", "weekly_retention",
    "merge_overlapping_sessions", "peak_concurrent_sessions", "session_duration_outliers",
    "heavy_users", "clustered_write", "session_start_heatmap", "cross_device_users",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf_medium, name):
    job = getattr(sessions, name)
    assert assert_same(job(spark, sf_medium), load_sql("docmart.plans", name), sf_medium) > 0


def test_approx_daily_users_within_five_percent(spark, sf_medium):
    exact = {r[0]: r[2] for r in sql_rows(sf_medium, load_sql("docmart.plans", "daily_active_users"))[0]}
    approx = {r["day"]: r["approx_users"] for r in sessions.approx_daily_users(spark, sf_medium).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf_medium):
    durations = {}
    for r in sessions._timed(sessions.merged_sessions(spark, sf_medium)).select(
            sessions.device_label_of_row().alias("d"), "minutes").where("minutes IS NOT NULL").collect():
        durations.setdefault(r["d"], []).append(r["minutes"])
    got = {r["device"]: r for r in sessions.approx_duration_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(durations)
    for dev, vals in durations.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor(q * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(q * n + 0.01 * n), 1), n)
            assert vals[lo - 1] <= got[dev][col] <= vals[hi - 1]


def test_session_start_heatmap_by_hand(spark, tmp_path):
    mon = dt.datetime(2024, 1, 1, 10, 15)  # a Monday
    sun = dt.datetime(2024, 1, 7, 23, 0)
    m = dt.timedelta(minutes=1)
    # Made-up sessions: an open one, one ending before it starts, an exact copy, a NULL start.
    rows = [
        ("a", 1, mon, "s1", "u1", mon, mon + 10 * m, ["/home"], "mobile", ["login"]),
        ("b", 2, mon, "s2", "u1", mon + 35 * m, None, None, "desktop", None),
        ("c", 3, mon, "s3", "u2", mon + 44 * m, mon + 39 * m, [], None, []),
        ("c", 3, mon, "s3", "u2", mon + 44 * m, mon + 39 * m, [], None, []),
        ("d", 4, sun, "s4", "u3", sun, sun + 60 * m, ["/cart"], "tablet", ["purchase"]),
        ("e", 5, sun, "s5", "u4", None, sun, None, "mobile", None),
    ]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["session_docs"]).write.parquet(f"{source}/session_docs.parquet")
    got = {tuple(r) for r in sessions.session_start_heatmap(spark, source).collect()}
    assert got == {(1, 10, 3, 2, 2, 2.5), (7, 23, 1, 1, 1, 60.0)}


def test_cross_device_users_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    # Made-up sessions: u1 on mobile twice and a NULL device (label 'other'), u2 on one unknown
    # device, a session without a user, and a later delivery moving u3's session to a new user
    # while its first-arrival device stays.
    rows = [
        ("a", 1, t0, "s1", "u1", t0, t0, None, "mobile", None),
        ("b", 2, t0, "s2", "u1", t0, t0, None, "mobile", None),
        ("c", 3, t0, "s3", "u1", t0, t0, None, None, None),
        ("d", 4, t0, "s4", "u2", t0, t0, None, "Mobile", None),
        ("e", 5, t0, "s5", None, t0, t0, None, "tablet", None),
        ("f", 6, t0, "s6", "u3", t0, t0, None, "desktop", None),
        ("g", 7, t0, "s6", "u2", t0, t0, None, "tablet", None),
    ]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["session_docs"]).write.parquet(f"{source}/session_docs.parquet")
    got = {tuple(r) for r in sessions.cross_device_users(spark, source).collect()}
    assert got == {(2, 2, 5)}
