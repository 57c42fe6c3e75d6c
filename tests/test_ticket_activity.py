"""Activity during tickets and the resolution curve against SQL, and on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from docmart.plans import ticket_activity
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same

T0 = dt.datetime(2024, 1, 3, 10)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.mark.parametrize("name", ["activity_during_tickets", "ticket_resolution_curve"])
def test_matches_sql(spark, sf_medium, name):
    assert assert_same(getattr(ticket_activity, name)(spark, sf_medium), load_sql("docmart.plans", name), sf_medium) > 0


def test_borders_and_unknown_times(spark, tmp_path):
    sessions = [("s1", at(0), at(1), ["purchase"]), ("s2", at(-500), at(500), None), ("s3", at(2), at(3), []),
                ("s4", at(3.5), at(4), []), ("s5", at(2), at(1), ["purchase"]), ("s6", None, at(2), [])]
    rows = [("x", i, T0, s, "u", begin, end, None, None, actions) for i, (s, begin, end, actions) in enumerate(sessions)]
    spark.createDataFrame(rows, DOC_SCHEMAS["session_docs"]).write.parquet(str(tmp_path / "session_docs.parquet"))
    tickets = [("t1", "u", "closed", at(1), at(2)), ("t2", "u", "open", at(3), None), ("t3", None, "closed", at(1), at(2)),
               ("t4", "u", "closed", at(2), at(1)), ("t5", "u", None, at(1), None), ("t6", "v", "pending", at(1), at(1))]
    rows = [("x", i, T0, t, user, status, "payment", None, begin, end) for i, (t, user, status, begin, end) in enumerate(tickets)]
    spark.createDataFrame(rows, DOC_SCHEMAS["ticket_docs"]).write.parquet(str(tmp_path / "ticket_docs.parquet"))
    got = ticket_activity.activity_during_tickets(spark, str(tmp_path)).collect()
    assert {r.ticket_id: (r.sessions, r.purchase_sessions) for r in got} == {
        "t1": (3, 1), "t2": (3, 0), "t3": (0, 0), "t4": (None, None), "t5": (None, None), "t6": (0, 0)}
    curve = ticket_activity.ticket_resolution_curve(spark, str(tmp_path)).collect()
    # t1 and t3 took one hour; t2 and t6 are still open.
    assert [tuple(r) for r in curve] == [("payment", 1, 4, 2, 0.5)]
