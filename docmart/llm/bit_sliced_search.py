"""Exact top-k search by inner product over a bit-sliced index.

An index block holds, for each attribute, one bitmap per bit of its quantised value. A query's
coarse scores are the weighted sum of attributes, computed for all rows at once by adding bitmaps
with carries. Walking the sum's slices from the most significant one finds the k-th best coarse
score; only rows within the quantisation error of it are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.session import materialize

BLOCK_ROWS = 16_384
QUERY_ROWS = 256
DROPPED_BITS = 3


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as array<long>; null if the vector is missing or has a
    missing or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def signed_digits(value: int) -> list[tuple[int, int]]:
    """``value`` as a sum of few signed powers of two: (exponent, sign) pairs, no two adjacent."""
    digits, power = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            digits.append((power, sign))
            value -= sign
        value >>= 1
        power += 1
    return digits


class SlicedBlock:
    """Rows of integer vectors with their bit slices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        coarse = (vectors - self.low) >> DROPPED_BITS
        pad = -len(ids) % 64
        self.all = self._bitmap(np.ones(len(ids), bool), pad)
        self.slices = [[self._bitmap((column >> j & 1).astype(bool), pad) for j in range(int(column.max()).bit_length())]
                       for column in coarse.T]

    @staticmethod
    def _bitmap(bits: np.ndarray, pad: int) -> np.ndarray:
        return np.packbits(np.pad(bits, (0, pad)), bitorder="little").view(np.uint64)

    def coarse_sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of the coarse scores plus a constant. A negative digit adds the
        complement of the attribute's slices, which differs from its negative by a constant."""
        columns: list[list[np.ndarray]] = []
        for weight, slices in zip(query.tolist(), self.slices, strict=True):
            for power, sign in signed_digits(weight):
                while len(columns) < power + len(slices):
                    columns.append([])
                for j, bitmap in enumerate(slices):
                    columns[power + j].append(bitmap if sign > 0 else ~bitmap)
        out, at = [], 0
        while at < len(columns):
            column = columns[at]
            if len(column) > 1 and at + 1 == len(columns):
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[at + 1].append(a & b | half & c)
            if len(column) == 2:
                columns[at + 1].append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            out.append(column[0] if column else np.zeros_like(self.all))
            at += 1
        return out

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k rows that score highest, ties to the smaller id; rows with the
        query's own id take no part."""
        rows = self.all & ~self._bitmap(self.ids == own, -len(self.ids) % 64)
        near = rows
        if int(np.bitwise_count(rows).sum()) > k:
            sums = self.coarse_sums(query)
            tied, wanted, bar = rows, k, 0
            for i in reversed(range(len(sums))):
                ones = tied & sums[i]
                n = int(np.bitwise_count(ones).sum())
                if n >= wanted:
                    tied, bar = ones, bar | 1 << i
                else:
                    tied, wanted = tied & ~sums[i], wanted - n
            # Dropped bits move a score by less than this many coarse steps.
            bar = max(0, bar - int(np.abs(query).sum()))
            above, tied = np.zeros_like(rows), rows
            for i in reversed(range(len(sums))):
                if bar >> i & 1:
                    tied = tied & sums[i]
                else:
                    above = above | tied & sums[i]
                    tied = tied & ~sums[i]
            near = above | tied
        at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        scores = self.vectors[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def _packed(rows: int, number: bool):
    """Gathers rows (id, v) into rows of packed arrays: (block,) ids, vectors, width. With ``number``
    a partition is one block, named by the partition's number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, list[int]]] = []

        def flush() -> pa.RecordBatch:
            width = max(len(v) for _, v in held)
            vectors = np.array([v + [0] * (width - len(v)) for _, v in held], dtype=np.int64)
            out = {"ids": pa.array([np.array([i for i, _ in held], np.int64).tobytes()], pa.binary()),
                   "vectors": pa.array([vectors.tobytes()], pa.binary()), "width": pa.array([width], pa.int32())}
            if number:
                out = {"block": pa.array([TaskContext.get().partitionId()], pa.int32())} | out
            held.clear()
            return pa.record_batch(out)

        for batch in batches:
            for i, v in zip(batch["id"].to_pylist(), batch["v"].to_pylist(), strict=True):
                held.append((i, v))
                if len(held) == rows:
                    yield flush()
        if held:
            yield flush()

    return pack


def top_by_inner_product(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best rows of ``rows`` (id, v) for each row of
    ``queries`` (id, v), v being array<long>.

    Rows without an id or vector take no part. Of repeated query ids the smallest vector asks once;
    repeated rows are candidates each. Shorter vectors count as ending in zeros.
    """
    rows = rows.where("id is not null and v is not null")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    fields = "ids binary, vectors binary, width int"
    index = rows.repartition(blocks).mapInArrow(_packed(2 * BLOCK_ROWS, True), f"block int, {fields}")
    asked = (queries.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"))
             .mapInArrow(_packed(QUERY_ROWS, False), fields)
             .select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width")))
    spread = materialize(asked).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        array = lambda cell, width: np.frombuffer(cell.as_py(), np.int64).reshape(-1, width.as_py())
        for batch in batches:
            for ids, v, width, q_ids, q_v, q_width in zip(*(batch[c] for c in (
                    "ids", "vectors", "width", "q_ids", "q_vectors", "q_width")), strict=True):
                if ids != last:
                    last, block = ids, SlicedBlock(np.frombuffer(ids.as_py(), np.int64), array(v, width))
                asked = np.zeros((len(q_ids.as_py()) // 8, max(width.as_py(), q_width.as_py())), np.int64)
                asked[:, :q_width.as_py()] = array(q_v, q_width)
                own = np.frombuffer(q_ids.as_py(), np.int64)
                found = [block.top(q[:width.as_py()], int(i), k) for i, q in zip(own, asked, strict=True)]
                yield pa.record_batch({"query_id": np.repeat(own, [len(f[0]) for f in found]),
                                       "id": np.concatenate([f[0] for f in found]),
                                       "score": np.concatenate([f[1] for f in found])})

    found = index.join(spread, "block").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
