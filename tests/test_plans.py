"""Physical plans of the main jobs: no Cartesian products or nested-loop joins, no Python in the
row path, partial aggregation before the merge's shuffle, and narrow scans."""

from __future__ import annotations

import pytest

from docmart.plans import events, marts, quality, recommendations, reviews, sessions, tickets, users
from docmart.plans.tables import merged_events, merged_sessions

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILDERS = [
    ("user_activity", lambda s, d: marts.user_activity(merged_sessions(s, d))),
    ("support_efficiency", lambda s, d: marts.support_efficiency(tickets.merged_tickets(s, d))),
    ("daily_active_users", sessions.daily_active_users),
    ("funnel_conversion", sessions.funnel_conversion),
    ("page_transitions", sessions.page_transitions),
    ("weekly_retention", sessions.weekly_retention),
    ("ticket_first_response", tickets.ticket_first_response),
    ("product_rating_summary", reviews.product_rating_summary),
    ("moderation_turnaround", reviews.moderation_turnaround),
    ("recommendation_popularity", recommendations.recommendation_popularity),
    ("recommended_then_reviewed", recommendations.recommended_then_reviewed),
    ("top_event_paths", events.top_event_paths),
    ("bot_deflection", tickets.bot_deflection),
    ("message_volume_daily", tickets.message_volume_daily),
    ("referrer_traffic", events.referrer_traffic),
    ("page_dwell_time", events.page_dwell_time),
    ("session_start_heatmap", sessions.session_start_heatmap),
    ("cross_device_users", sessions.cross_device_users),
    ("user_overview", users.user_overview),
    ("check_constraints", quality.check_constraints),
    ("hourly_load_volume", quality.hourly_load_volume),
    ("list_column_profile", quality.list_column_profile),
]


@pytest.mark.parametrize("name,build", BUILDERS, ids=[b[0] for b in BUILDERS])
def test_no_cartesian_or_python(spark, sf_small, name, build):
    plan = _plan(build(spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_merge_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(merged_events(spark, sf_small))
    assert "partial_min_by" in plan and "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning(event_id")


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = sessions.daily_active_users(spark, sf_small)
    scan = df._jdf.queryExecution().executedPlan().toString()
    read = scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "pages_visited" not in read and "actions" not in read and "device" not in read


def _read_schema(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("ReadSchema"):].split("\n")[0]


def test_merged_columns_prune_one_by_one(spark, sf_small):
    # The heatmap needs user and times; the merge must not drag the list columns along with them.
    read = _read_schema(sessions.session_start_heatmap(spark, sf_small))
    assert "user_id" in read and "end_time" in read
    assert "pages_visited" not in read and "actions" not in read and "device" not in read
    read = _read_schema(events.referrer_traffic(spark, sf_small))
    assert "details" in read and "timestamp" not in read and "event_type" not in read
