"""Near duplicates by SimHash: fingerprints, an exact search for close ones, and their groups.

Fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` bit segments, so only
fingerprints that share a segment's value need comparing. Each such set is ordered by population
count and cut into tiles; two tiles are compared whole, by exclusive-or and bit counts, unless
their population counts differ by more than the radius, when no pair can be close. Equal
fingerprints are one row throughout, however many documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.graph import connected_components
from docmart.session import materialize

TILE = 2048


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included: a bit is set if it is set in
    over half of their XXH64 values. Words are runs of anything but ASCII white space, with A-Z in
    lower case. A text of fewer words is one shingle; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends[-n:].tolist(), strict=True)),
                         np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a long (the same 64 bits, signed)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64), index=texts.index)

    return of(text)


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns rows sorted by (segment, bits, ones) into tiles of at most TILE fingerprints of one
    segment value. A tile carries its fingerprints as bytes and its range of population counts."""
    held: list[np.ndarray] = []

    def tiles(rows: np.ndarray, last: bool) -> tuple[list[tuple], np.ndarray]:
        cuts = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
        out, begin = [], 0
        for end in [*cuts.tolist(), len(rows)]:
            if end == len(rows) and not last:
                break
            for a in range(begin, end, TILE):
                part = rows[a:min(a + TILE, end)]
                out.append((int(part[0, 0]), int(part[0, 1]), int(part[0, 3]), int(part[0, 2]), int(part[-1, 2]),
                            part[:, 3].tobytes()))
            begin = end
        return out, rows[begin:]

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        names = ("segment", "bits", "first", "low", "high", "prints")
        return pa.record_batch([pa.array([t[i] for t in out], k) for i, k in enumerate(kinds)], names=names)

    for batch in batches:
        held.append(np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                              for c in ("segment", "bits", "ones", "fingerprint")], axis=1))
        rows = np.concatenate(held)
        full, keep = tiles(rows, last=False)
        whole = len(keep) // TILE * TILE
        if whole:
            more, _ = tiles(keep[:whole], last=True)
            full, keep = full + more, keep[whole:]
        held = [keep]
        if full:
            yield batch_of(full)
    if held and len(held[0]):
        yield batch_of(tiles(held[0], last=True)[0])


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (x, y) that connect exactly the fingerprints of two tiles that are close, directly or
    through others of these tiles. At most one pair for each fingerprint is returned, so a crowded
    tile gives a star, not all its pairs."""
    close = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
    rows, cols = np.nonzero(close)
    nodes, at = np.unique(np.concatenate([a[rows], b[cols]]), return_inverse=True)
    left, right = at[:len(rows)], at[len(rows):]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        np.minimum.at(least, right, least[left])
        least = least[least]
        if np.array_equal(before, least):
            break
    apart = least != np.arange(len(nodes))
    return np.stack([nodes[apart], nodes[least[apart]]], axis=1)


def close_prints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (src, dst) between distinct fingerprints (column ``fingerprint``) at most ``radius``
    bits apart; their connected components are those of all such pairs."""
    width, segments = 64 // (radius + 1), radius + 1
    value = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(
        F.lit((1 << (width if i < radius else 64 - radius * width)) - 1))
    keyed = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.posexplode(
        F.array(*(value(i) for i in range(segments)))).alias("segment", "bits"))
    tiles = materialize(keyed.repartitionByRange("segment", "bits", "ones", "fingerprint")
                        .sortWithinPartitions("segment", "bits", "ones", "fingerprint")
                        .mapInArrow(_cut_tiles, "segment int, bits long, first long, low int, high int, prints binary"))
    a, b = tiles.alias("a"), tiles.alias("b")
    pairs = a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.bits") == F.col("b.bits"))
                   & ((F.col("a.low") < F.col("b.low")) | (F.col("a.low") == F.col("b.low"))
                      & (F.col("a.first") <= F.col("b.first")))
                   & (F.col("b.low") - F.col("a.high") <= radius)).select(
        F.col("a.prints").alias("left"), F.col("b.prints").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links_between(np.frombuffer(x.as_py(), np.int64), np.frombuffer(y.as_py(), np.int64), radius)
                     for x, y in zip(batch["left"], batch["right"], strict=True)]
            links = np.concatenate([np.empty((0, 2), np.int64), *found])
            yield pa.record_batch({"src": pa.array(links[:, 0]), "dst": pa.array(links[:, 1])})

    return pairs.mapInArrow(compare, "src long, dst long").distinct()


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``near_duplicates`` with ``_group``, the smallest fingerprint of the group, which tells groups
    apart whatever the ids are."""
    prints = materialize(prints)
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_least")))
    nodes = connected_components(close_prints(distinct.select("fingerprint"), radius))
    named = (distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_group")))
    least = named.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return prints.join(named.join(least, "_group").select("fingerprint", "component_id", "_group"), "fingerprint")


def near_duplicates(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Adds ``component_id`` to rows (doc_id, fingerprint, ...): the smallest doc_id that can be
    reached over fingerprints at most ``radius`` bits apart, the row's own included.

    Rows without words share fingerprint 0 and link like any other. Rows without an id belong to
    groups but never name one; a group of such rows alone has a null id.
    """
    return _grouped(prints, radius).drop("_group")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id (rows without
    an id last, equal ids by a hash of their texts). Rows equal in id and text count as one."""
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                      F.xxhash64("text").alias("text_hash"))
    grouped = _grouped(row.select(F.col("id").alias("doc_id"), "text_hash",
                                  simhash(F.col("row.text"), shingle).alias("fingerprint")), radius)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), "text_hash")
    kept = grouped.groupBy("_group").agg(F.min(order).alias("k")).select("k.id", "k.text_hash")
    once, kept = row.dropDuplicates(["id", "text_hash"]).alias("a"), kept.alias("b")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    return once.join(kept, same, "left_semi").select("row.*")
