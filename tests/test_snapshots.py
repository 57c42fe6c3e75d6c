"""Snapshots loaded one after another. The documents are made up."""

from __future__ import annotations

import datetime as dt
import json

from docmart.plans import load
from docmart.schemas import DOC_SCHEMAS, EXPORT_LINES_SCHEMA, SESSIONS
from docmart.sources.documents import read_documents


def ticket(key: str, status: str) -> str:
    return json.dumps({"ticket_id": key, "status": status, "issue_type": status})


def test_later_snapshots_win_and_replays_change_nothing(spark, tmp_path):
    days = {"first": [ticket("t0", "open")] * 8 + [ticket("t1", "open")], "second": [ticket("t1", "closed"), "{"]}
    for name, bodies in days.items():
        rows = [(i + 1, "SupportTickets", b) for i, b in enumerate(bodies)]
        spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).write.parquet(f"{tmp_path}/{name}/export_lines.parquet")
    seen = []
    for name in ("first", "second", "second", "first"):
        rows = load.load_staged_lines(spark, f"{tmp_path}/{name}", f"{tmp_path}/wh").collect()
        found = {r.key_value: json.loads(r.record) for r in rows}
        seen.append({k: (v["status"], v["issue_type"]) for k, v in found.items()})
    assert seen == [{"t0": ("open", "open"), "t1": ("open", "open")}] + [{"t0": ("open", "open"), "t1": ("closed", "open")}] * 3


def test_daily_snapshots_equal_a_replay_in_python(spark, sf_small):
    days = 3
    got = load.snapshot_loads(spark, sf_small, days=days).collect()
    docs = sorted(read_documents(spark, sf_small, "session_docs").dropDuplicates(["_seq"]).collect(), key=lambda r: r._seq)
    table: dict[str, dict] = {}
    for n in range(days):
        midnight = dt.datetime(2024, 1, 2 + n)
        source = {r["_id"]: r for r in docs if r["_extracted_at"] <= midnight}
        for r in sorted(source.values(), key=lambda r: r["_seq"]):
            row = table.setdefault(r.session_id, {"start_time": r.start_time, "device": (r.device or "").lower()})
            row |= {c: r[c] for c in SESSIONS.last_wins}
    assert len(got) == len(table) > 0 and "device" in DOC_SCHEMAS["session_docs"].fieldNames()
    for r in got:
        want = table[r.session_id]
        assert all(r[c] == want[c] for c in ("start_time", *SESSIONS.last_wins))
