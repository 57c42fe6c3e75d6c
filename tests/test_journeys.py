"""Frequent journeys against counting every subsequence of every path."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from docmart.plans.journeys import frequent_journeys, frequent_sequences


def every_journey(paths: list[list[str]], one_in: int) -> dict[tuple[str, ...], int]:
    counts = Counter(j for p in paths for j in {c for n in range(2, len(p) + 1) for c in combinations(p, n)})
    return {j: n for j, n in counts.items() if n * one_in >= len(paths)}


def found(df) -> dict[tuple[str, ...], int]:
    rows = df.collect()
    assert len({tuple(r.pages) for r in rows}) == len(rows)
    return {tuple(r.pages): r.sessions for r in rows}


def test_equals_counting_all_subsequences(spark):
    # 140 paths, of which 7 (one in 20) follow the last journey; its share isn't exact in binary.
    paths = [list("abcab")] * 30 + [list("ba")] * 40 + [["a"]] * 33 + [list("Aab")] * 30 + [list("xyzxyzxyz")] * 7
    given = spark.createDataFrame([(p,) for p in paths], "pages array<string>")
    for local in (1, 1000):
        assert found(frequent_sequences(given, local_entries=local)) == every_journey(paths, 20)
    assert frequent_sequences(given.limit(0)).count() == 0


def test_shorter_journeys_are_as_frequent(spark, sf_small):
    journeys = found(frequent_journeys(spark, sf_small))
    assert journeys
    for pages, sessions in journeys.items():
        if len(pages) > 2:
            assert all(journeys[pages[:i] + pages[i + 1:]] >= sessions for i in range(len(pages)))
