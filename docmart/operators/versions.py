"""Delivery-history operators: each delivery with the previous (or next) delivery of its key.

Arrival order is ``_seq`` alone, so stretches of it are the chunks of the prefix scan. The previous position of every delivery is a running maximum of
``_seq`` (exclusive), and its values are then fetched by an equi-join on (key, position), which
has no hot key even when one business key holds a large share of the deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.operators.scans import prefix_max
from docmart.session import materialize

SEQ = "_seq"
EXTRACTED_AT = "_extracted_at"
CHUNK = 1_000_000


def with_previous(deliveries: DataFrame, key: str, columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_seq`` and ``<prefix><col>`` for each column: the key's delivery just before.

    ``deliveries`` must hold one row per ``_seq`` and a non-NULL key. The first delivery of a key
    gets NULLs.
    """
    deliveries = materialize(deliveries)
    chunk = F.floor(F.col(SEQ) / CHUNK)
    positioned = prefix_max(deliveries, [key], [SEQ], F.col(SEQ), chunk, "prev_seq", include_current=False)
    previous = deliveries.select(
        F.col(key).alias("_pkey"), F.col(SEQ).alias("_pseq"), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    )
    joined = positioned.join(
        previous, (positioned[key] == previous["_pkey"]) & (positioned["prev_seq"] == previous["_pseq"]), "left"
    )
    return joined.drop("_pkey", "_pseq")


def with_next_time(deliveries: DataFrame, key: str, out: str = "next_extracted_at") -> DataFrame:
    """Add ``out``: the ``_extracted_at`` of the key's next delivery by ``_seq`` (NULL for the last)."""
    deliveries = materialize(deliveries)
    pairs = with_previous(deliveries.select(key, SEQ, EXTRACTED_AT), key, [])
    nexts = pairs.where(F.col("prev_seq").isNotNull()).select(
        F.col(key).alias("_nkey"), F.col("prev_seq").alias("_nseq"), F.col(EXTRACTED_AT).alias(out)
    )
    joined = deliveries.join(
        nexts, (deliveries[key] == nexts["_nkey"]) & (deliveries[SEQ] == nexts["_nseq"]), "left"
    )
    return joined.drop("_nkey", "_nseq")
