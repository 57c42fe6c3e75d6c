"""Turns of conversations in order, where one conversation may hold much of a table.

No step gathers a conversation. Its turns are sorted over several partitions and cut into pieces of a
bounded number of turns; what is summed along a conversation is summed in each piece, then over pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.session import new_run_dir

#: Turns lie in pieces of at most two to this power.
PIECE_BITS = 12


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, pos, piece): positions rise along every conversation, by turn.

    Missing turns come first; equal turns follow role, then the beginning and a hash of the text. Rows
    without a conv_id belong to no conversation and are left out. The result is stored, so a position
    stays the same however often the rows are read.
    """
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), "role", "text")
    # The last key deals copies of one turn over several partitions.
    order = ["conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.substring("text", 1, 100),
             F.xxhash64("text"), "_row"]
    placed = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(
        *order).drop("_row").withColumn("pos", F.monotonically_increasing_id())
    path = new_run_dir(turns.sparkSession, "conversations")
    placed.withColumn("piece", F.shiftright("pos", PIECE_BITS)).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def running_sums(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Adds the sum of each value over all turns of the conversation up to this one."""
    rows = rows.withColumns({f"_{n}": v for n, v in values.items()})
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv_id", "piece").agg(*(F.sum(f"_{n}").alias(n) for n in values)).select(
        "conv_id", "piece", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}_before") for n in values))
    here = Window.partitionBy("conv_id", "piece").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.withColumns({f"_{n}": F.sum(f"_{n}").over(here) for n in values}).join(earlier, ["conv_id", "piece"])
    return sums.withColumns({n: F.col(f"_{n}") + F.col(f"_{n}_before") for n in values}).drop(
        *(f"_{n}{end}" for n in values for end in ("", "_before")))


def joined_digests(lines: DataFrame, key: Sequence[str], order: Sequence[str], separator: str) -> DataFrame:
    """The key and ``sha256`` of its ``line`` values in order, joined by ``separator``.

    Such a digest needs all lines of its key one after another, so they pass through one task, but a
    batch at a time: nothing is gathered.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        names = [*key, "sha256"]
        for batch in batches:
            done = []
            for *at, line in zip(*(batch[n].to_pylist() for n in (*key, "line")), strict=True):
                if at == last:
                    state.update(separator.encode())
                else:
                    if state:
                        done.append((*last, state.hexdigest()))
                    last, state = at, hashlib.sha256()
                state.update(line.encode("utf-8", "replace"))
            yield _batch(done, names)
        yield _batch([(*last, state.hexdigest())] if state else [], names)

    rows = lines.select(*(F.col(k).cast("long") for k in key), *order, "line").repartition(*key).sortWithinPartitions(
        *key, *order).select(*key, "line")
    return rows.mapInArrow(digest, ", ".join(f"{k} long" for k in key) + ", sha256 string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64()] * (len(names) - 1) + [pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
