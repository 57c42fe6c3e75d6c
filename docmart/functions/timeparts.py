"""Time differences and exact rounding.

Durations are computed as whole microseconds (``timestamp_diff``), so every later step is integer
arithmetic until the final scale is applied. Rounding is half away from zero, the rule of a
numeric column in a relational store; Spark's plain cast truncates instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Signed fractional minutes, as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours, as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def div_round_half_away(numerator: Column, denominator: int | Column) -> Column:
    """``numerator / denominator`` rounded half away from zero, in exact integer arithmetic.

    ``denominator`` must be positive. The quotient is taken as ``(x - x mod m) / m`` over
    decimal(38,0), which is exact, unlike flooring a rounded decimal quotient.
    """
    d = (denominator if isinstance(denominator, Column) else F.lit(denominator)).cast("decimal(38,0)")
    n = numerator.cast("decimal(38,0)")
    x = F.abs(n) * 2 + d
    m = d * 2
    quotient = ((x - F.pmod(x, m)) / m).cast("decimal(38,0)")
    return F.when(n < 0, -quotient).otherwise(quotient)


def round_micros(micros: Column, unit_micros: int, places: int = 0) -> Column:
    """Round a microsecond count to ``places`` decimals of ``unit_micros``, half away from zero.

    Returns a decimal with ``places`` digits after the point.
    """
    scaled_unit = unit_micros // (10 ** places)
    steps = div_round_half_away(micros.cast("decimal(38,0)"), scaled_unit)
    if places == 0:
        return steps
    return (steps / F.lit(10 ** places)).cast(f"decimal(38,{places})")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def parse_text_time(text: Column) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits, read as UTC; NULL for
    anything else."""
    return F.when(text.rlike(TEXT_TIME_PATTERN), F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT)))


def utc_timestamp(value) -> Column:
    """A timestamp literal read as UTC wall time, whatever the Python process's zone.

    Accepts a ``datetime`` (naive means UTC) or text ``YYYY-MM-DD HH:MM:SS[.ffffff]``.
    """
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        import datetime as _dt
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.to_timestamp(F.lit(text))
