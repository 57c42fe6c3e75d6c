"""MinHash signatures and banded locality-sensitive hashing over set-valued columns.

Signatures are computed per row with higher-order functions (no shuffle). Bands of ``rows``
consecutive minhashes are hashed into bucket ids; two sets become a candidate pair when they share
a bucket in some band, which happens with probability 1 - (1 - J^rows)^bands for Jaccard J. Only
candidates are compared; the all-pairs product is never formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minhash_signature(items: Column, num_hashes: int, seed: int = 0) -> Column:
    """``num_hashes`` minimum hash values of a non-empty set column (array of strings)."""
    return F.transform(
        F.sequence(F.lit(seed), F.lit(seed + num_hashes - 1)),
        lambda i: F.array_min(F.transform(items, lambda p: F.xxhash64(i, p))),
    )


def band_buckets(signature: Column, bands: int, rows: int) -> Column:
    """One (band, bucket) struct per band: the band index and a hash of its ``rows`` minhashes."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice(signature, j * rows + 1, F.lit(rows))).alias("bucket")),
    )


def candidate_pairs(sets: DataFrame, key: str, items: str, bands: int = 20, rows: int = 4) -> DataFrame:
    """Distinct pairs (a, b), a < b, of keys whose sets share a bucket in at least one band."""
    buckets = sets.select(
        F.col(key).alias("k"),
        F.explode(band_buckets(minhash_signature(F.col(items), bands * rows), bands, rows)).alias("b"),
    ).select("k", "b.band", "b.bucket")
    left = buckets.select(F.col("k").alias("a"), "band", "bucket")
    right = buckets.select(F.col("k").alias("b"), "band", "bucket")
    return left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def jaccard(a: Column, b: Column) -> Column:
    """|a and b| / |a or b| of two non-empty distinct-element arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
