"""Reports over published tables, file layout, snapshots and equal users, on small or made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from docmart.plans import marts, recommendations, reviews, sessions, tickets, users
from docmart.plans.load import load_warehouse, open_warehouse
from docmart.schemas import DOC_SCHEMAS
from docmart.session import new_run_dir

T0 = dt.datetime(2024, 1, 5, 12)


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_reports_over_a_warehouse_equal_those_over_exports(spark, sf_small):
    root = new_run_dir(spark, "test")
    load_warehouse(spark, sf_small, root)
    for report in (marts.user_activity_mart, marts.support_efficiency_mart, sessions.page_frequency,
                   tickets.ticket_first_response, reviews.flag_frequency, users.user_overview,
                   recommendations.recommendation_popularity):
        assert rows_of(report(spark, root)) == rows_of(report(spark, sf_small)), report.__name__
    plan = sessions.daily_active_users(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan and "min_by" not in plan


def test_a_date_has_few_files(spark, sf_small):
    root = new_run_dir(spark, "test")
    table = sessions.clustered_write(spark, sf_small, root)
    dates = table.select("start_date").distinct().count()
    assert len(open_warehouse(spark, root).read("user_sessions_by_date").inputFiles()) <= dates + 8


def test_users_with_equal_lists_pair_up_once(spark):
    folder = new_run_dir(spark, "test")
    same, near, other = ["a", "b", "c", "d"], ["a", "b", "c", "d", "e"], ["x", "y", "z"]
    lists = [(f"u{i:02}", same if i % 2 else same[::-1]) for i in range(30)] + [("near", near), ("other", other), ("few", ["a"])]
    spark.createDataFrame([(u, i, T0, u, items, T0) for i, (u, items) in enumerate(lists)], DOC_SCHEMAS[
        "recommendation_docs"]).write.parquet(f"{folder}/recommendation_docs.parquet")
    got = {(r["user_a"], r["user_b"]): r["est_jaccard"] for r in recommendations.similar_users_minhash(spark, folder).collect()}
    equal = {pair: score for pair, score in got.items() if "near" not in pair}
    assert len(equal) == 30 * 29 // 2 and set(equal.values()) == {1.0}
    assert {score for pair, score in got.items() if "near" in pair} <= {0.8}
    assert all(a < b for a, b in got)
