"""Conversation repair and the prefix trie against brute force, and token files against the tokenizer.

All chat turns here are made up for the tests, faults included.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest

from docmart.llm import conversation_repair, conversations, prefix_trie, token_files

TURNS = "conv_id long, turn long, role string, text string, pos string, piece int"
SPACE = " \t\n\x0b\f\r"
ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


@pytest.fixture(scope="module")
def turns(spark):
    """Short conversations with nulls, ties, repeated rows, one long conversation and clashing columns."""
    draw, rows = random.Random(7), []
    texts = ["Yes.", "No!", "Cut off", "", " \n", None, "Why? ", "So it is."]
    for conv in range(40):
        for turn in range(draw.randint(1, 60 if conv == 3 else 7)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            rows.append((conv // 2 if conv > 30 else conv, draw.choice([turn, turn, turn, None]), role,
                         draw.choice(texts) if conv != 3 else f"Turn {turn}.", "x", 1))
    return spark.createDataFrame([*rows, *rows[:4], (None, 0, "user", "Lost.", "x", 1)], TURNS)


def in_turn(turns, missing: str) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for r in turns.where("conv_id is not null").collect():
        found[r.conv_id].append((r.turn, *(missing if v is None else v for v in (r.role, r.text))))
    # Missing roles sort first, as nulls and as spaces or empty texts alike.
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in found.items()}


def cheapest(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair, found by trying edits in order of cost."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("delete" if not bare or (role, text) in seen else "" if bare[-1] in ".!?" else "short")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, list(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        new = [(r[0], r) for r in ("user", "assistant") if (last, r[0]) in ALLOWED]
        for initial, role in new:
            heapq.heappush(queue, (cost + 2, edits + "I", i, initial, (*lines, f"{role}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, last, lines))
            if faults[i] != "delete":
                extra = faults[i] == "short"
                if (last, role[:1]) in ALLOWED:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for initial, role in new:
                    heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, initial, (*lines, f"{role}:{text}")))


def test_repair_is_the_cheapest_whatever_the_pieces(turns, monkeypatch):
    for module in (conversations, conversation_repair):
        monkeypatch.setattr(module, "PIECE_BITS", 2)
    got = {r.conv_id: r for r in conversation_repair.report(turns).collect()}
    rows = in_turn(turns, " ")
    assert got.keys() == rows.keys()
    for conv, given in rows.items():
        cost, edits, lines = cheapest(given)
        assert (got[conv].cost, got[conv].audit) == (cost, edits)
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_are_counted(spark):
    rows = [(1, 2, "user", "Hello."), (1, 4, "user", "Hello."), (1, 5, "assistant", ""), (1, 7, "assistant", "And")]
    r = conversation_repair.report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.audit, r.cost) == (2, 1, 1, 1, 2, "KDDK", 7)


def test_empty_tables_stay_empty(spark, turns):
    none = turns.limit(0)
    assert conversation_repair.report(none).count() == 0
    assert prefix_trie.prefix_trie(none, none.select("conv_id")).count() == 0


@pytest.mark.parametrize("small", [8, 1 << 12])
def test_trie_equals_brute_force(turns, small):
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    idle = ids.sparkSession.range(100, 102).withColumnRenamed("id", "conv_id")
    got = {(r.depth, r.conv_id): r for r in prefix_trie.prefix_trie(turns, ids.union(idle), small).collect()}
    rows = in_turn(turns, "") | {100: [], 101: []}
    members = defaultdict(list)
    for conv in sorted(rows):
        path = tuple(r[1:] for r in rows[conv])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, len(path)))
    assert len(got) == len(members)
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        row = got[len(path), convs[0][0]]
        children = [p for p in below if len(p) == len(path) + 1]
        assert row.parent_conv_id == (members[path[:-1]][0][0] if path else None)
        assert (row.n_convs, row.n_children) == (len(convs), len(children))
        assert row.n_leaves == sum(not any(q[:-1] == p for q in below if q) for p in below)
        assert row.saved_tokens == sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c, length in convs if length == len(path))
        assert row.ends_sha256 == hashlib.sha256(ends.encode()).hexdigest()


def test_words_encode_as_the_whole_text_does():
    encoder = token_files.WordEncoder(token_files.read_tokenizer())
    draw, letters = random.Random(3), "ab eéß\n\t \x1c\x85\xa0'sтп漢🙂²½12_-.,!"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "it's.\nIt'll, \n\n be!!", "a <|endoftext|> b", "word " * 3000]:
        ids = np.frombuffer(encoder.encode(text), encoder.type).tolist()
        assert ids == encoder.library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    rows = [(5, "Five words are in here.", 1), (5, "again five", 1), (-2, None, 2), (None, "no id", 3), (9, "", 4),
            (7, "long text\n" * 20_000, 5), (0, "zero", 6)]
    tokenizer = token_files.read_tokenizer()
    encoder = token_files.WordEncoder(tokenizer)
    for given in (rows, []):
        folder = f"{tmp_path}/{uuid.uuid4().hex}"
        docs = spark.createDataFrame(given, "doc_id long, text string, start int").repartition(3)
        token_files.write_tokens(docs, folder, tokenizer)
        back = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in back] == sorted((r[0] for r in given), key=lambda i: (i is not None, i or 0))
        assert [r.start for r in back] == np.cumsum([0, *(r.n_tokens for r in back)])[:-1].tolist()
        ids = sorted((r.doc_id or -10, np.frombuffer(r.ids, "<u4").tolist()) for r in back)
        assert ids == sorted((i or -10, encoder.library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in given)
