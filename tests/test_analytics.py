"""Ticket, review, recommendation, event and user analytics against plain SQL statements (sf0.01)."""

from __future__ import annotations

import datetime as dt

import pytest

from docmart.plans import events, recommendations, reviews, tickets, users
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same

CASES = [
    (tickets, "ticket_messages_flat"), (tickets, "ticket_first_response"), (tickets, "support_daily_summary"),
    (tickets, "ticket_status_history"), (tickets, "ticket_backlog_daily"), (tickets, "bot_deflection"), (tickets, "message_volume_daily"),
    (reviews, "product_rating_summary"), (reviews, "moderation_backlog"), (reviews, "flag_frequency"),
    (reviews, "review_text_stats"), (reviews, "moderation_turnaround"),
    (recommendations, "recommendation_popularity"), (recommendations, "recommendation_churn"),
    (recommendations, "recommendation_history"), (recommendations, "stale_recommendation_overwrites"),
    (recommendations, "recommended_then_reviewed"), (recommendations, "recommendation_as_of_review"),
    (events, "event_type_hourly_counts"), (events, "top_event_paths"), (events, "referrer_traffic"), (events, "page_dwell_time"),
    (users, "user_overview"), (users, "orphan_users"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf_medium, module, name):
    job = getattr(module, name)
    n = assert_same(job(spark, sf_medium), load_sql("docmart.plans", name), sf_medium)
    # Every user with tickets or reviews has sessions in these tables; orphans are tested below.
    assert n > 0 or name == "orphan_users"


def test_orphan_users_on_built_tables(spark, tmp_path):
    import datetime as dt

    from docmart.schemas import DOC_SCHEMAS

    t0 = dt.datetime(2024, 1, 3, 10)
    tables = {
        "session_docs": [("a", 1, t0, "s1", "u1", t0, t0, [], "mobile", [])],
        "ticket_docs": [("b", 2, t0, "t1", "u1", "open", "payment", [], t0, t0),
                        ("c", 3, t0, "t2", "u2", "open", "payment", None, t0, t0),
                        ("d", 4, t0, "t3", "u2", "closed", None, None, t0, t0),
                        ("e", 5, t0, "t4", None, "closed", None, None, t0, t0)],
        "review_docs": [("f", 6, t0, "r1", "u3", "p1", "text", "5", "pending", [], t0),
                        ("g", 7, t0, "r2", "u2", "p1", "", "1", "approved", None, t0)],
        "recommendation_docs": [("h", 8, t0, "u4", ["p1"], t0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, DOC_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {tuple(r) for r in users.orphan_users(spark, str(tmp_path)).collect()}
    assert got == {("u2", 2, 1), ("u3", 0, 1)}
    profile = {r["user_id"]: r for r in users.user_overview(spark, str(tmp_path)).collect()}
    assert set(profile) == {"u1", "u2", "u3", "u4"}
    assert profile["u1"]["open_tickets"] == 1 and profile["u4"]["has_recommendation"]
    assert profile["u2"]["sessions"] == 0 and profile["u2"]["last_session_start"] is None


def test_review_sample_is_reproducible_and_near_one_percent(spark, sf_medium):
    a = {r["review_id"] for r in reviews.review_sample(spark, sf_medium).collect()}
    b = {r["review_id"] for r in reviews.review_sample(spark, sf_medium).collect()}
    assert a == b
    merged = reviews.merged_reviews(spark, sf_medium)
    n = merged.count()
    assert abs(len(a) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1
    other = {r["review_id"] for r in reviews.review_sample(spark, sf_medium, seed=8).collect()}
    assert other != a


def test_similar_users_minhash_against_all_pairs(spark, sf_medium):
    sets = {r["user_id"]: set(r["items"]) for r in recommendations.merged_recommendations(spark, sf_medium).select(
        "user_id", recommendations.product_set(recommendations.F.col("recommended_products")).alias("items")).collect()
        if len(r["items"]) >= 3}
    users = sorted(sets)
    truth = {}
    for i, a in enumerate(users):
        for b in users[i + 1:]:
            truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = [(r["user_a"], r["user_b"], r["est_jaccard"]) for r in recommendations.similar_users_minhash(spark, sf_medium).collect()]
    assert len(got) == len({(a, b) for a, b, _ in got})
    for a, b, est in got:
        assert a < b and truth[(a, b)] >= 0.3 and abs(est - truth[(a, b)]) <= 0.15 and est >= 0.5
    strong = {p for p, j in truth.items() if j >= 0.7}
    found = {(a, b) for a, b, _ in got}
    assert not strong or len(strong & found) >= 0.9 * len(strong)


def test_referrer_traffic_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    # Made-up events: a re-delivered event, an exact copy, and details without a usable referrer.
    rows = [
        ("a", 1, t0, "e1", t0, "click", '{"path": "/a", "ref": "/home"}'),
        ("b", 5, t0, "e1", t0, "click", '{"path": "/b", "ref": "/home"}'),
        ("c", 2, t0, "e2", t0, "view", '{"path": "/b", "ref": "/home", "ms": 10}'),
        ("d", 3, t0, "e3", t0, "view", '{"ref": "/home", "path": "/a"}'),
        ("e", 4, t0, "e4", t0, "view", '{"ref": "/home"}'),
        ("f", 6, t0, "e5", t0, "view", '{"path": "/a", "ref": 5}'),
        ("g", 7, t0, "e6", t0, "view", '"/home"'),
        ("h", 8, t0, "e7", t0, "view", None),
        ("i", 9, t0, "e8", t0, "scroll", '{"path": "/c", "ref": "/cart"}'),
        ("i", 9, t0, "e8", t0, "scroll", '{"path": "/c", "ref": "/cart"}'),
    ]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["event_docs"]).write.parquet(f"{source}/event_docs.parquet")
    got = {tuple(r) for r in events.referrer_traffic(spark, source).collect()}
    assert got == {("/home", 4, 2, "/b", 2), ("/cart", 1, 1, "/c", 1)}
    assert_same(events.referrer_traffic(spark, source), load_sql("docmart.plans", "referrer_traffic"), source)


def test_bot_deflection_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    bot, agent, user = ("bot", "hi", None), ("support", "ok", None), ("user", "help", None)
    # Made-up tickets: bot-only, bot then agent, agent only, no messages, NULL list, NULL message and
    # sender, an odd status spelling, and a later version that adds an agent reply.
    rows = [
        ("a", 1, t0, "t1", "u1", "closed", "payment", [user, bot], t0, t0),
        ("b", 2, t0, "t2", "u1", "resolved", "payment", [user, bot, agent], t0, t0),
        ("c", 3, t0, "t3", "u2", "open", "payment", [user, agent], t0, t0),
        ("d", 4, t0, "t4", "u2", "open", "payment", [], t0, t0),
        ("e", 5, t0, "t5", "u3", "closed", "payment", None, t0, t0),
        ("f", 6, t0, "t6", "u3", "resolved", "payment", [None, (None, "x", None), bot], t0, t0),
        ("g", 7, t0, "t7", "u4", "CLOSED", "payment", [bot], t0, t0),
        ("h", 8, t0, "t8", "u4", "closed", None, [bot], t0, t0),
        ("i", 9, t0, "t9", "u5", "pending", "shipping", [bot], t0, t0),
        ("j", 10, t0, "t9", "u5", "closed", "shipping", [bot, agent], t0, t0),
    ]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["ticket_docs"]).write.parquet(f"{source}/ticket_docs.parquet")
    got = {r["issue_type"]: tuple(r)[1:] for r in tickets.bot_deflection(spark, source).collect()}
    assert got == {"payment": (7, 4, 2, 3, 2, 2 / 7), None: (1, 1, 0, 1, 1, 1.0), "shipping": (1, 1, 1, 0, 0, 0.0)}
    assert_same(tickets.bot_deflection(spark, source), load_sql("docmart.plans", "bot_deflection"), source)


def test_page_dwell_time_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    # Made-up events: whole, negative, decimal, text and boolean dwell times, and a plain path string.
    details = ['{"path": "/a", "ms": 5}', '{"path": "/a", "ms": -3}', '{"path": "/a", "ms": 2.5}',
               '{"path": "/a", "ms": "7"}', '{"path": "/a", "ms": true}', '{"path": "/a"}', '"/a"',
               '{"path": "/b", "ms": 10}', '{"ms": 99}', None]
    rows = [(f"x{i}", i + 1, t0, f"e{i}", t0, "view", d) for i, d in enumerate(details)]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["event_docs"]).write.parquet(f"{source}/event_docs.parquet")
    got = {tuple(r) for r in events.page_dwell_time(spark, source).collect()}
    assert got == {("/a", 7, 2, 1.0, -3, 5, 2), ("/b", 1, 1, 10.0, 10, 10, 10)}
    assert_same(events.page_dwell_time(spark, source), load_sql("docmart.plans", "page_dwell_time"), source)


def test_message_volume_daily_by_hand(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 5, 12)
    # Made-up messages: emoji and a decomposed accent (code points count), a NULL text, a NULL
    # sender, an unreadable send time, a NULL message, and a fractional-second time.
    msgs1 = [("user", "ok \U0001F44D", "2024-01-05 10:00:00"), ("support", "é", "2024-01-05 11:00:00.5"),
             ("support", None, "2024-01-05 12:00:00"), None, ("bot", "hi", "05/01/2024")]
    msgs2 = [("user", "help", "2024-01-06 00:00:01"), (None, "x", "2024-01-05 23:59:59"), ("user", "more", None)]
    rows = [("a", 1, t0, "t1", "u1", "open", "payment", msgs1, t0, t0),
            ("b", 2, t0, "t2", "u2", "open", "payment", msgs2, t0, t0)]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, DOC_SCHEMAS["ticket_docs"]).write.parquet(f"{source}/ticket_docs.parquet")
    got = {tuple(r) for r in tickets.message_volume_daily(spark, source).collect()}
    d5, d6 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    assert got == {(d5, "user", 1, 1, 4.0), (d5, "support", 2, 1, 2.0), (d5, None, 1, 1, 1.0),
                   (d6, "user", 1, 1, 4.0)}
    assert_same(tickets.message_volume_daily(spark, source), load_sql("docmart.plans", "message_volume_daily"), source)
