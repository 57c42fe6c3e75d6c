"""Keyed merge (upsert) of document deliveries into a table, as one grouped aggregation.

A relational upsert applies rows one at a time: a new key is inserted, an existing key has only
its listed columns overwritten, so the remaining columns keep the first arrival's value. The same
result as a set operation: group every row of the stored table and of the incoming deliveries by
key, take the first-arrival columns from the row with the smallest arrival position and the
last-arrival columns from the row with the largest. Where a stored row and a delivery have the
same position, the delivery was merged before and the stored row stands, repairs included.

The merge is associative, so a load need not touch what is stored: it appends the merged rows of
its own batch as a further part of the table, and reading merges the parts by the same rule, the
older part standing where positions are equal.

Each stored row remembers the positions of the deliveries its values came from (``_first_seq``
and ``_last_seq``). That makes the merge order-insensitive: replaying a delivery already merged,
or merging a batch that was split in two, gives the same table.

At scale this is one shuffle on the key; ``min_by``/``max_by`` aggregate partially before the
shuffle, so a key holding a large share of the deliveries costs one row per map task, not one
task holding all its rows. An incoming NULL overwrites: nothing is coalesced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SEQ = "_first_seq"
LAST_SEQ = "_last_seq"
#: Orders the parts of a table by age, oldest first.
PART = "_part"


def as_merge_rows(deliveries: DataFrame, key: str, first_wins: Sequence[str], last_wins: Sequence[str],
                  order: str = "_seq") -> DataFrame:
    """Shape deliveries as merge input: each one is both the first and the last of its own values."""
    return deliveries.select(
        key, *first_wins, *last_wins,
        F.col(order).alias(FIRST_SEQ), F.col(order).alias(LAST_SEQ),
    )


def keyed_merge(rows: DataFrame, key: str | list[str], first_wins: Sequence[str], last_wins: Sequence[str]) -> DataFrame:
    """Collapse merge rows to one row per key (a column or several) by the first/last arrival rules."""
    # One aggregate per column rather than one per rule over a struct: positions are unique per key
    # (rows equal in position are copies), so every column comes from the same row either way, and
    # a job that needs only some columns lets the optimizer drop the others from the scan and the
    # shuffle (a struct's unused fields would travel along).
    first, last = F.col(FIRST_SEQ), F.col(LAST_SEQ)
    if PART in rows.columns:
        first, last = F.struct(first, F.col(PART)), F.struct(last, -F.col(PART))
    aggs = [F.min_by(c, first).alias(c) for c in first_wins]
    aggs += [F.max_by(c, last).alias(c) for c in last_wins]
    aggs += [F.min(FIRST_SEQ).alias(FIRST_SEQ), F.max(LAST_SEQ).alias(LAST_SEQ)]
    return rows.groupBy(key).agg(*aggs)


def upsert(stored: DataFrame | None, deliveries: DataFrame, key: str, first_wins: Sequence[str],
           last_wins: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Merge ``deliveries`` (rows with ``_seq``) into ``stored`` (rows with merge positions).

    ``stored`` may be None for an empty table. Keys absent from the deliveries keep their stored
    row: deletions in the source never remove rows. Output columns: ``columns`` (default: key,
    first-wins, last-wins) followed by the two merge positions.
    """
    incoming = as_merge_rows(deliveries, key, first_wins, last_wins)
    if stored is not None:
        return merge_parts([stored, incoming], key, first_wins, last_wins, columns)
    return merge_parts([incoming], key, first_wins, last_wins, columns)


def merge_parts(parts: Sequence[DataFrame], key: str, first_wins: Sequence[str], last_wins: Sequence[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key from parts with merge positions, oldest part first."""
    needed = [key, *first_wins, *last_wins, FIRST_SEQ, LAST_SEQ]
    rows = parts[0].select(*needed)
    if len(parts) > 1:
        rows = reduce(DataFrame.unionByName, (p.select(*needed, F.lit(i).alias(PART)) for i, p in enumerate(parts)))
    return merge_rows(rows, key, first_wins, last_wins, columns)


def merge_rows(rows: DataFrame, key: str, first_wins: Sequence[str], last_wins: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key from rows with merge positions; where ``rows`` has ``PART``, the smaller is older."""
    merged = keyed_merge(rows, key, first_wins, last_wins)
    ordered = list(columns) if columns else [key, *first_wins, *last_wins]
    return merged.select(*ordered, FIRST_SEQ, LAST_SEQ)
