"""Erasure and reconciliation of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docmart.functions.timeparts import utc_timestamp
from docmart.plans.erasure import USER_TABLES, erase, erase_user
from docmart.plans.load import load_batches, open_warehouse, read_exports
from docmart.plans.reconcile import reconcile_warehouse
from docmart.schemas import ENTITIES
from docmart.sql_text import load_sql
from tests.oracle import canonical_rows, duck


def test_an_erased_user_stays_away(spark, sf_small, tmp_path):
    root = str(tmp_path)
    exports = read_exports(spark, sf_small)
    got = {r.table_name: r for r in erase_user(spark, sf_small, root).collect()}
    wh = open_warehouse(spark, root)
    count = lambda: {t: wh.read(t).count() for t in exports}
    users = lambda: sum(wh.read(t).where("user_id = 'user_1'").count() for t in USER_TABLES)
    assert len(got) == 5 and got["event_logs"].erased_rows == 0 and sum(r.erased_rows for r in got.values()) > 0
    before = count()
    assert before == {t: r.row_count for t, r in got.items()} and users() == 0
    load_batches(wh, exports)
    assert count() == before and users() == 0
    # No file of a current or an earlier part has the user any longer.
    for table in USER_TABLES:
        files = f"{root}/data/{table}"
        assert spark.read.parquet(*(f"{files}/{p}" for p in os.listdir(files))).where("user_id = 'user_1'").count() == 0


def test_erased_rows_are_the_stored_ones(spark, sf_small, tmp_path):
    early = {t: rows.where(F.col("_extracted_at") <= utc_timestamp("2024-01-16 00:00:00"))
             for t, rows in read_exports(spark, sf_small).items()}
    wh = open_warehouse(spark, str(tmp_path))
    load_batches(wh, early)
    stored = {(t, r[0]) for t, key in USER_TABLES.items() for r in wh.read(t).where("user_id = 'user_1'").select(key).collect()}
    other = open_warehouse(spark, str(tmp_path))
    removed, left = erase(other, "user_1")
    assert {tuple(r) for r in removed.collect()} == stored
    # The folders come from another object, so they are reported instead of deleted.
    assert sorted(left) == sorted(p for t in USER_TABLES for p in wh.tables()[t]) and all(map(os.path.isdir, left))


def test_stale_values_by_column(spark, sf_small):
    got = {(r.table_name, r.column_name): (r.row_count, r.differing) for r in reconcile_warehouse(spark, sf_small).collect()}
    want = {}
    names = dict(zip([e.table for e in ENTITIES], (
        "upsert_sessions", "upsert_events", "upsert_tickets", "upsert_recommendations", "upsert_moderation"), strict=True))
    for e in ENTITIES:
        con, sql = duck(sf_small), load_sql("docmart.plans", names[e.table])
        stored = con.execute(sql).fetchall()
        con.execute(f"CREATE TEMP TABLE latest AS SELECT DISTINCT ON ({e.key}) * FROM {e.docs_table} ORDER BY {e.key}, _seq DESC")
        con.execute(f"CREATE OR REPLACE VIEW {e.docs_table} AS SELECT * FROM latest")
        source = con.execute(sql).fetchall()
        at = e.columns.index(e.key)
        for i, column in enumerate(e.columns):
            if i != at:
                pairs = [canonical_rows([(r[at], r[i]) for r in rows], [e.key, column], e.json_columns) for rows in (stored, source)]
                want[e.table, column] = (len(stored), (pairs[0] - pairs[1]).total())
    assert got == want and len(got) == 27
    assert all(got[e.table, c][1] == 0 for e in ENTITIES for c in e.last_wins) and any(n for _, n in got.values())
