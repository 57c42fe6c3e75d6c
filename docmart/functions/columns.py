"""Small column helpers shared by the jobs: device flags and labels, list lengths, ticket status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device categories that get a one-hot flag, in flag order.
DEVICE_CATEGORIES = ("mobile", "desktop", "tablet", "other")
DEVICE_FLAGS = tuple(f"device_{c}" for c in DEVICE_CATEGORIES)

# Ticket statuses that count as still open.
OPEN_STATUSES = ("open", "pending")


def one_hot_device(device: Column) -> list[Column]:
    """Four booleans, one per category; exact, case-sensitive match; NULL or unknown -> all false."""
    return [device.eqNullSafe(F.lit(c)).alias(f"device_{c}") for c in DEVICE_CATEGORIES]


def device_label(mobile: Column, desktop: Column, tablet: Column) -> Column:
    """First true flag among mobile, desktop, tablet; otherwise 'other'."""
    return (
        F.when(mobile, F.lit("mobile"))
        .when(desktop, F.lit("desktop"))
        .when(tablet, F.lit("tablet"))
        .otherwise(F.lit("other"))
    )


def device_label_of_row() -> Column:
    return device_label(F.col("device_mobile"), F.col("device_desktop"), F.col("device_tablet"))


def list_length(arr: Column) -> Column:
    """Element count, NULL for a NULL or empty list (a relational ARRAY_LENGTH)."""
    n = F.size(arr)
    return F.when(n > 0, n)


def is_open_status(status: Column) -> Column:
    """True for exactly 'open' or 'pending', NULL for a NULL status, else false."""
    return status.isin(*OPEN_STATUSES)


def contains_exact(arr: Column, value: str) -> Column:
    """Whether a list holds ``value`` exactly; NULL and empty lists hold nothing."""
    return F.coalesce(F.array_contains(arr, F.lit(value)), F.lit(False))
