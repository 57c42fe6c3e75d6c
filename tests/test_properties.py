"""Property tests of the merge and keep-latest laws on generated deliveries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docmart.operators.merge import upsert
from docmart.plans.clean import drop_stale

KEYS = st.sampled_from(["k1", "k2", "k3", None])
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
SCHEMA = "key string, first_col string, last_col string, _seq long"


@st.composite
def deliveries(draw):
    rows = draw(st.lists(st.tuples(KEYS.filter(lambda k: k is not None), VALUES, VALUES), min_size=1, max_size=12))
    seqs = draw(st.permutations(list(range(1, len(rows) + 1))))
    return [(k, a, b, s) for (k, a, b), s in zip(rows, seqs)]


def row_at_a_time(rows):
    """A relational upsert applied in arrival order: insert, else overwrite only last_col."""
    table = {}
    for key, a, b, _ in sorted(rows, key=lambda r: r[3]):
        if key in table:
            table[key] = (table[key][0], b)
        else:
            table[key] = (a, b)
    return {(k, a, b) for k, (a, b) in table.items()}


def merged(spark, stored, rows):
    batch = spark.createDataFrame(rows, SCHEMA)
    return upsert(stored, batch, "key", ["first_col"], ["last_col"])


def as_set(df):
    return {(r["key"], r["first_col"], r["last_col"]) for r in df.collect()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=deliveries(), cut=st.integers(min_value=0, max_value=12))
def test_merge_laws(spark, rows, cut):
    once = merged(spark, None, rows)
    assert as_set(once) == row_at_a_time(rows)
    ordered = sorted(rows, key=lambda r: r[3])
    first, second = ordered[:cut], ordered[cut:]
    stored = merged(spark, None, first) if first else None
    split = merged(spark, stored, second) if second else stored
    assert as_set(split) == as_set(once)
    replayed = merged(spark, once, rows)
    assert as_set(replayed) == as_set(once)


@st.composite
def timed_rows(draw):
    rows = draw(st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(min_value=0, max_value=3))),
                         min_size=1, max_size=12))
    base = dt.datetime(2024, 1, 1)
    return [(i, k, None if h is None else base + dt.timedelta(hours=h)) for i, (k, h) in enumerate(rows)]


@SETTINGS
@given(rows=timed_rows())
def test_keep_latest_equals_anti_join(spark, rows):
    df = spark.createDataFrame(rows, "_seq long, key string, ts timestamp")
    got = {r["_seq"] for r in drop_stale(df, "key", "ts").collect()}
    want = {s for s, k, t in rows
            if not any(k is not None and k2 == k and t is not None and t2 is not None and t2 > t for _, k2, t2 in rows)}
    assert got == want
    again = {r["_seq"] for r in drop_stale(drop_stale(df, "key", "ts"), "key", "ts").collect()}
    assert again == got
