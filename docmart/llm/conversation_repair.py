"""Repairs the structure of damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in turns, ending with the
assistant; an empty one is sound too. Turns can be kept, given another role, deleted or inserted. What a
prefix of a conversation may continue with depends on one of four states alone, so two cost vectors that
meet at a turn, one from either end, tell which state the best repair has there; both halves are then
solved in the same way, and nothing larger than one vector is kept for a turn.

A piece of turns acts on the four states just as one turn does. Pieces are therefore weighed apart, the
states between them settled for the whole conversation, and each piece repaired on its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.conversations import PIECE_BITS, in_order, joined_digests
from docmart.session import materialize

#: States are named by the role of the last turn; START has none yet.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: After which states each role may come.
AFTER = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
#: Turns to insert where a conversation ends in each state.
MISSING_AT_END = (0, 2, 1, 0)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What a turn allows: anything, anything at the extra cost of a truncated text, or deletion only.
SOUND, CUT_SHORT, UNUSABLE = range(3)
SPACE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")

#: For each state before: (state after, cost, rank of the edits among those from this state).
Step = Sequence[Sequence[tuple[int, int, int]]]


@functools.cache
def cheapest_edits(role: int, kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """(cost, edits) from one state to another over one turn. Edits are named by their initials; the
    turn's own edit comes last, after any insertions. The first in alphabetical order wins ties."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for begin in range(4):
        at = begin
        for inserted in range(3):
            ways = [(DELETE, "D", at)]
            if kind != UNUSABLE:
                ways += [(REROLE + TRUNCATED * kind, "R", to) for to in (USER, ASSISTANT) if at in AFTER[to]]
                if at in AFTER.get(role, ()):
                    ways.append((KEEP + TRUNCATED * kind, "K", role))
            for cost, edit, to in ways:
                way = cost + INSERT * inserted, "I" * inserted + edit
                best[begin, to] = min(best.get((begin, to), way), way)
            at = ASSISTANT if at == USER else USER
    return best


@functools.cache
def turn_step(code: int) -> Step:
    """How one turn acts on the states; ``code`` is its role plus four times what it allows."""
    best = cheapest_edits(code % 4, code // 4)
    step = []
    for begin in range(4):
        ends = sorted((edits, to, cost) for (b, to), (cost, edits) in best.items() if b == begin)
        step.append([(to, cost, rank) for rank, (_, to, cost) in enumerate(ends)])
    return step


def advance(reached: dict[int, tuple[int, int]], step: Step) -> dict[int, tuple[int, int]]:
    """State -> (least cost, rank of its edits among all states) after one more step. Edits that end with
    a turn's own edit are never the beginning of one another, so ranks stay right as they grow."""
    best: dict[int, tuple[int, int, int]] = {}
    for begin, (cost, rank) in reached.items():
        for to, more, among in step[begin]:
            way = cost + more, rank, among
            best[to] = min(best.get(to, way), way)
    ranked = sorted(best, key=lambda s: best[s][1:])
    return {s: (best[s][0], rank) for rank, s in enumerate(ranked)}


def crossings(steps: Sequence[Step], begin: int, end: int) -> list[int]:
    """The states before, between and after the steps, by meeting in the middle."""
    states = [begin, *[begin] * (len(steps) - 1), end]
    open_spans = [(0, len(steps))]
    while open_spans:
        low, high = open_spans.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        reached = {states[low]: (0, 0)}
        for step in steps[low:middle]:
            reached = advance(reached, step)
        left = {states[high]: 0}
        for i in range(high - 1, middle - 1, -1):
            ways = ((b, min((more + left[to] for to, more, _ in steps[i][b] if to in left), default=None)) for b in range(4))
            left = {b: cost for b, cost in ways if cost is not None}
        states[middle] = min(reached.keys() & left.keys(), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
        open_spans += [(low, middle), (middle, high)]
    return states


def piece_step(codes: Iterable[int]) -> Step:
    """How several turns in a row act on the states."""
    steps, out = [turn_step(c) for c in codes], []
    for begin in range(4):
        reached = {begin: (0, 0)}
        for step in steps:
            reached = advance(reached, step)
        out.append([(to, cost, rank) for to, (cost, rank) in reached.items()])
    return out


def count_illegal(roles: Sequence[int]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    return sum(b not in (USER, ASSISTANT) or a == START or a not in AFTER[b] for a, b in zip(roles, roles[1:]))


def _weigh(codes: pd.Series) -> pd.DataFrame:
    rows = []
    for piece in codes:
        roles = [c % 4 for c in piece]
        rows.append((piece_step(piece), roles[0], roles[-1], count_illegal(roles)))
    return pd.DataFrame(rows, columns=["step", "first", "last", "illegal"])


def _settle(pieces: pd.Series) -> pd.DataFrame:
    rows = []
    for conversation in pieces:
        steps = [p["weight"]["step"] for p in conversation]
        reached = {START: (0, 0)}
        for step in steps:
            reached = advance(reached, step)
        total = lambda s: (reached[s][0] + INSERT * MISSING_AT_END[s], reached[s][1])
        end = min(reached, key=total)
        borders = sum(count_illegal((a["weight"]["last"], b["weight"]["first"]))
                      for a, b in zip(conversation, conversation[1:]))
        rows.append((total(end)[0], borders + sum(p["weight"]["illegal"] for p in conversation),
                     crossings(steps, START, end)))
    return pd.DataFrame(rows, columns=["cost", "illegal", "states"])


def _edit(codes: pd.Series, begin: pd.Series, end: pd.Series, is_last: pd.Series) -> pd.Series:
    def edits(piece: Sequence[int], begin: int, end: int, is_last: bool) -> list[tuple]:
        out, at = [], begin
        states = crossings([turn_step(c) for c in piece], begin, end)
        for row, code in enumerate(piece):
            done = cheapest_edits(code % 4, code // 4)[states[row], states[row + 1]][1]
            if row == len(piece) - 1 and is_last:
                done += "I" * MISSING_AT_END[end]
            for step, edit in enumerate(done):
                if edit in "RI":
                    at = ASSISTANT if at == USER else USER
                elif edit == "K":
                    at = code % 4
                out.append((row, step, edit, ROLES[at] if edit in "RI" else None))
        return out

    return pd.Series([edits(*p) for p in zip(codes, begin, end, is_last, strict=True)])


def find_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, piece, pos, turn, initial, fault) of turns in order. The first that applies is a turn's
    fault: blank, duplicate (role and text came before in the conversation), truncated (no ``.``, ``!`` or
    ``?`` at the end); a sound turn has none."""
    text = F.rtrim("text", F.lit(SPACE))
    marked = ordered.select("conv_id", "piece", "pos", "turn", F.left("role", F.lit(1)).alias("initial"),
                            F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("content"),
                            (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(*".!?")).alias("truncated"))
    repeated = marked.groupBy("conv_id", "content").agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when(F.col("blank"), "blank").when(F.col("pos") > F.col("first"), "duplicate").when(
        F.col("truncated"), "truncated")
    return marked.join(repeated, ["conv_id", "content"], "left").select(
        "conv_id", "piece", "pos", "turn", "initial", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Faults, edits and costs of all conversations. A missing role or text counts as a space, so a turn
    without text is blank and one without role can't keep it.

    * faults: what ``find_faults`` says of every turn;
    * edits: one row each (conv_id, pos, step, edit, role, text), to be read by pos and step. ``edit`` is K
      (keep), R (another role), D (delete) or I (insert an empty text); role and text are the repaired ones;
    * costs: (conv_id, cost, illegal), illegal being neighbours whose roles may not follow each other.
    """
    weigh, settle, edit = (F.pandas_udf(f, t) for f, t in (
        (_weigh, "step array<array<array<long>>>, first int, last int, illegal long"),
        (_settle, "cost long, illegal long, states array<int>"),
        (_edit, "array<struct<row int, step int, edit string, role string>>")))
    ordered = in_order(turns.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}))
    faults = materialize(find_faults(ordered))
    role = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(
        F.col("initial") == "a", ASSISTANT).otherwise(START)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(
        F.col("fault") == "truncated", CUT_SHORT).otherwise(SOUND)
    pieces = faults.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("pos", (role + 4 * kind).alias("code")))).alias("rows"))
    pieces = materialize(pieces.withColumn("weight", weigh(F.col("rows.code"))))
    settled = materialize(pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "weight"))).alias("pieces")).select(
        "conv_id", "pieces.piece", settle("pieces").alias("s")))
    each = settled.select("conv_id", "s.states", F.posexplode("piece").alias("i", "piece")).select(
        "conv_id", "piece", F.get("states", F.col("i")).alias("begin"), F.get("states", F.col("i") + 1).alias("end"),
        (F.col("i") + 2 == F.size("states")).alias("is_last"))
    edits = pieces.join(each, ["conv_id", "piece"]).select(
        "conv_id", "rows", F.explode(edit(F.col("rows.code"), "begin", "end", "is_last")).alias("e")).select(
        "conv_id", F.col("rows")[F.col("e.row")]["pos"].alias("pos"), "e.step", "e.edit", F.col("e.role").alias("new"))
    repaired = edits.join(ordered.select("pos", "role", "text"), "pos").select(
        "conv_id", "pos", "step", "edit", F.coalesce("new", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return faults, repaired, settled.select("conv_id", "s.cost", "s.illegal")


def joined_in_order(edits: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The edits' initials of each key as one text."""
    return edits.groupBy(*key).agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct(*order, "edit"))), lambda e: e["edit"]), "").alias("edit"))


def report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), faults by kind, illegal neighbours, the cost
    of the repair, its edits' initials in order (audit), and a digest of the repaired turns."""
    faults, edits, costs = repair(turns)
    edits = materialize(edits)
    found = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in FAULTS))
    audit = joined_in_order(joined_in_order(edits.withColumn("piece", F.shiftright("pos", PIECE_BITS)), ["conv_id", "piece"],
                                            ["pos", "step"]), ["conv_id"], ["piece"]).withColumnRenamed("edit", "audit")
    lines = edits.where("edit != 'D'").select("conv_id", "pos", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_digests(lines, ["conv_id"], ["pos", "step"], "\n").withColumnRenamed("sha256", "repaired_sha256")
    return found.join(costs, "conv_id").join(audit, "conv_id").join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
