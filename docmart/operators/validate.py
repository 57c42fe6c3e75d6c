"""Rule checks that must pass before a load writes anything.

All tables are checked in one Spark job: one aggregate row per table, computed over the key and
short-text columns only (column pruning keeps the scan narrow), then compared on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.schemas import SHORT_TEXT_LIMIT


class KeyViolation(ValueError):
    """Raised when a load input holds a NULL or over-long business key."""


def rule_counts(docs: DataFrame, key: str, short_text: Sequence[str], limit: int = SHORT_TEXT_LIMIT) -> DataFrame:
    """One row: NULL keys, over-long keys and rows with an over-long short-text value.

    Length counts Unicode code points, untrimmed.
    """
    present = [c for c in short_text if c in docs.columns and c != key]
    long_value = F.lit(False)
    for c in present:
        long_value = long_value | F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))
    return docs.agg(
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(F.char_length(F.col(key)) > limit).alias("long_key"),
        F.count_if(long_value).alias("long_value"),
    )


def check_keys(inputs: Mapping[str, tuple[DataFrame, str]], limit: int = SHORT_TEXT_LIMIT) -> dict[str, tuple[int, int]]:
    """NULL and over-long key counts per named input, all computed in one job."""
    parts = [
        df.agg(
            F.count_if(F.col(key).isNull()).alias("null_key"),
            F.count_if(F.char_length(F.col(key)) > limit).alias("long_key"),
        ).select(F.lit(name).alias("name"), "null_key", "long_key")
        for name, (df, key) in inputs.items()
    ]
    if not parts:
        return {}
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: (int(r["null_key"]), int(r["long_key"])) for r in rows}


def assert_valid_keys(inputs: Mapping[str, tuple[DataFrame, str]], limit: int = SHORT_TEXT_LIMIT) -> None:
    """Fail, before any write, if any input has a NULL key or a key longer than ``limit``."""
    bad = {n: c for n, c in check_keys(inputs, limit).items() if c[0] or c[1]}
    if bad:
        detail = ", ".join(f"{n}: {c[0]} NULL keys, {c[1]} over-long keys" for n, c in sorted(bad.items()))
        raise KeyViolation(f"load refused, nothing written ({detail})")
