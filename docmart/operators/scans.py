"""Running (prefix) aggregates that stay parallel when one group is huge.

A running maximum or sum per user ordered by time is naturally a window over the user, but one
user holding a large share of the rows would then sit in a single task. Instead the rows are cut
into chunks that follow the order (for example the hour of the timestamp): each chunk computes its
own total, a prefix over the small per-chunk totals gives what came before every chunk, and a
window inside each chunk finishes the job. The per-chunk table is bounded by groups x time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.session import materialize


def prefix_max(df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, chunk: Column,
               out: str, include_current: bool = True) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same ``by`` group that come earlier in
    ``order`` (and the row itself if ``include_current``). ``chunk`` must not decrease along
    ``order`` within a group. NULL values are ignored; no earlier value gives NULL."""
    rows = materialize(df.withColumn("_chunk", chunk).withColumn("_value", value))
    totals = rows.groupBy(*by, "_chunk").agg(F.max("_value").alias("_chunk_max"))
    before = totals.select(
        *by, "_chunk",
        F.max("_chunk_max").over(
            Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before"),
    )
    upto = 0 if include_current else -1
    local = rows.withColumn(
        "_local",
        F.max("_value").over(
            Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
        ),
    )
    joined = local.join(before, on=[*by, "_chunk"], how="left")
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_chunk", "_value", "_local", "_before")


def prefix_sums(df: DataFrame, by: Sequence[str], order: Sequence[str], values: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``<v>_upto`` for each value column: the sum of ``v`` over the rows of the same ``by`` group up to
    and including this one in ``order``. ``chunk`` must not decrease along ``order`` within a group."""
    rows = materialize(df.withColumn("_chunk", chunk))
    w_before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*by, "_chunk").agg(*[F.sum(v).alias(v) for v in values]).select(
        *by, "_chunk", *[F.coalesce(F.sum(v).over(w_before), F.lit(0)).alias(f"_{v}_before") for v in values])
    w_local = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[F.sum(v).over(w_local).alias(f"_{v}_local") for v in values])
    return local.join(before, [*by, "_chunk"]).select(
        *df.columns, *[(F.col(f"_{v}_before") + F.col(f"_{v}_local")).alias(f"{v}_upto") for v in values])


def prefix_sums_by_time(events: DataFrame, time_col: str, value_cols: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``<v>_upto`` for each value column: the sum of ``v`` over all events with time <= this
    event's time (ties included), across the whole frame.

    ``chunk`` must be a coarsening of ``time_col`` (for example the minute). The per-chunk totals
    table is as long as the time span in chunks and is scanned by one small window.
    """
    rows = materialize(events.withColumn("_chunk", chunk))
    totals = rows.groupBy("_chunk").agg(*[F.sum(v).alias(f"_{v}_chunk") for v in value_cols])
    w_before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "_chunk", *[F.coalesce(F.sum(f"_{v}_chunk").over(w_before), F.lit(0)).alias(f"_{v}_before")
                    for v in value_cols]
    )
    w_local = Window.partitionBy("_chunk").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", *[F.sum(v).over(w_local).alias(f"_{v}_local") for v in value_cols])
    joined = local.join(before, on="_chunk", how="left")
    return joined.select(
        *events.columns,
        *[(F.col(f"_{v}_before") + F.col(f"_{v}_local")).alias(f"{v}_upto") for v in value_cols],
    )
