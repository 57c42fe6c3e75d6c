"""Journeys: page sequences that many sessions follow, whatever they visit in between."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans.tables import merged_sessions
from docmart.session import materialize

#: A journey is frequent if at least one path in this many follows it.
ONE_IN = 20
#: Entries of the projected paths that one task may take over to finish a prefix by itself.
LOCAL_ENTRIES = 2_000_000
ANY_LENGTH = 2**31 - 1


def frequent_sequences(paths: DataFrame, one_in: int = ONE_IN, local_entries: int = LOCAL_ENTRIES) -> DataFrame:
    """(pages, sessions, share) of every sequence of two or more pages that at least one in ``one_in`` rows
    of ``paths`` (pages: array, without NULLs) holds in order, gaps allowed.

    Prefixes grow by one page in each pass over all paths until what is left of one is small enough for
    a single task.
    """
    total = paths.count()
    # Half a path below the least count, so that rounding of the share can't leave out a journey right at it.
    least = max(0.0, (-(-total // one_in) - 0.5) / max(1, total))
    steps = paths.select(F.transform("pages", lambda page: F.array(page)).alias("sequence"))
    found = PrefixSpan(minSupport=least, maxPatternLength=ANY_LENGTH,
                       maxLocalProjDBSize=local_entries).findFrequentSequentialPatterns(steps)
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"),
        (F.col("freq") / F.lit(max(1, total))).alias("share"))


def frequent_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys that at least 5% of all merged sessions with a page follow."""
    pages = merged_sessions(spark, source_dir).select(F.array_compact("pages_visited").alias("pages"))
    return frequent_sequences(materialize(pages.where(F.size("pages") > 0)))
