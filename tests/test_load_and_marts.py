"""The five merges and the two marts against plain SQL statements of their results, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from docmart.plans import load, marts
from docmart.sql_text import load_sql
from tests.oracle import assert_same

CASES = [
    ("upsert_sessions", load.upsert_sessions, ()),
    ("upsert_events", load.upsert_events, ("details",)),
    ("upsert_tickets", load.upsert_tickets, ("messages",)),
    ("upsert_recommendations", load.upsert_recommendations, ("recommended_products",)),
    ("upsert_moderation", load.upsert_moderation, ("flags",)),
    ("user_activity_mart", marts.user_activity_mart, ()),
    ("support_efficiency_mart", marts.support_efficiency_mart, ()),
]


@pytest.mark.parametrize("name,job,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_medium, name, job, json_cols):
    n = assert_same(job(spark, sf_medium), load_sql("docmart.plans", name), sf_medium, json_cols)
    assert n > 0
