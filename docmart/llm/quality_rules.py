"""Quality rules whose thresholds adapt to each language and source.

A fixed cut-off for, say, symbols fits one language's news sites and fails another's forums. Here
every measure is sketched (KLL quantile sketches) per language and source. Sketches merge, so
groups too small to speak for themselves fall back on the merged sketches of their language, then
of the whole corpus. A document is kept if each measure lies within the fence of its group. All of
it is DataFrame expressions: the texts never leave the JVM and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.session import materialize

_SPACES = " \t\n\x0b\f\r"
#: Measures, each with the least distance between its median and its fence.
MEASURES = {"symbol_share": 0.03, "repeat_share": 0.3, "dup_line_share": 0.4}
FENCE = 8.0
GROUP_ROWS = 200


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and counts of each whole text: n_words, word_chars, n_symbols, n_lines,
    n_dup_lines and n_repeat_words. A missing text counts as empty.

    Words are runs of characters other than ASCII white space. Words that lie in a repeated
    three-word window are found by sorting the windows' hashes and comparing neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, _SPACES, " " * len(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    parts = docs.select(
        "doc_id", "lang", "source", F.array_remove(F.split(spaced, " "), "").alias("words"), lines.alias("lines"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    words, size = F.col("words"), F.size("words")
    windows = F.when(size >= 3, F.transform(
        F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))
    hashed = parts.select(
        "doc_id", "lang", "source", size.cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<long>")).alias("windows"))
    some = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = hashed.withColumn("windows", F.when(some, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    size = F.size("windows")
    pairs = F.zip_with(F.slice("windows", 1, size - 1), F.slice("windows", 2, size - 1),
                       lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    starts = placed.withColumn("starts", F.when(F.col("windows").isNotNull(), F.sort_array(
        F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))).drop("windows")
    size = F.size("starts")
    covered = F.aggregate(F.zip_with(F.slice("starts", 1, size - 1), F.slice("starts", 2, size - 1),
                                     lambda a, b: F.least(b - a, F.lit(3))), F.lit(3), lambda n, x: n + x)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def thresholds(counts: DataFrame, group_rows: int = GROUP_ROWS, fence: float = FENCE) -> DataFrame:
    """(lang, source, one limit per measure). A limit is the median plus ``fence`` times the distance
    from the median to the upper quartile, or the measure's least distance if that is more.

    A group that is largely junk must not set its own limit by it. So its distance is at most that
    of its language, and its median counts up to the language's limit; languages are held to the
    corpus in the same way. A group of fewer than ``group_rows`` documents takes the limits of its
    language, and a language with fewer those of the corpus, from merged sketches.
    """
    sketches = materialize(counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))
    merged = lambda *by: sketches.groupBy(*by).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def quartiles(level: DataFrame, name: str, *by: str) -> DataFrame:
        at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        return level.select(*by, F.struct("n", *(
            F.struct(at(m, 0.5).alias("middle"), (at(m, 0.75) - at(m, 0.5)).alias("spread")).alias(m)
            for m in MEASURES)).alias(name))

    def limits(level: str, wider: str | None = None) -> Column:
        """Spread and limit of each measure, held to those of the wider level; F.least skips nulls."""
        out = []
        for m, least in MEASURES.items():
            middle, spread = F.col(f"{level}.{m}.middle"), F.col(f"{level}.{m}.spread")
            if wider:
                middle = F.least(middle, F.col(f"{wider}.{m}.limit"))
                spread = F.least(spread, F.col(f"{wider}.{m}.spread"))
            out.append(F.struct(spread.alias("spread"), (middle + F.greatest(F.lit(least), fence * spread))
                                .alias("limit")).alias(m))
        return F.struct(*out)

    own = quartiles(sketches, "own", "lang", "source")
    lang = quartiles(merged("lang"), "wide", F.col("lang").alias("of"))
    corpus = quartiles(merged(), "all").select(limits("all").alias("all"))
    joined = own.join(lang, own["lang"].eqNullSafe(lang["of"]), "left").join(corpus, how="left")
    held = joined.withColumn("held", F.when(F.col("wide.n") >= group_rows, limits("wide", "all")).otherwise(F.col("all")))
    best = held.withColumn("best", F.when(F.col("own.n") >= group_rows, limits("own", "held")).otherwise(F.col("held")))
    return best.select("lang", "source", F.struct(*(F.col(f"best.{m}.limit").alias(m) for m in MEASURES)).alias("limit"))


def judge(docs: DataFrame, group_rows: int = GROUP_ROWS, fence: float = FENCE) -> DataFrame:
    """One row for each document with its counts, ``base_failed`` and ``kept``.

    Base rules fail texts under 50 words and texts with over half their words in repeated
    three-word windows. The others are kept if each measure is within the limit of their language
    and source; only they shape the limits. Missing languages and sources form groups of their own.
    """
    counts = materialize(with_text_counts(docs).select(
        "*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        _share("n_symbols", "word_chars").alias("symbol_share"), _share("n_repeat_words", "n_words")
        .alias("repeat_share"), _share("n_dup_lines", "n_lines").alias("dup_line_share")))
    limits = thresholds(counts.where(~F.col("base_failed")), group_rows, fence).alias("t")
    counts = counts.alias("c")
    same = F.col("c.lang").eqNullSafe(F.col("t.lang")) & F.col("c.source").eqNullSafe(F.col("t.source"))
    within = [F.coalesce(F.col(f"c.{m}") <= F.col(f"t.limit.{m}"), F.lit(True)) for m in MEASURES]
    kept = ~F.col("base_failed")
    for one in within:
        kept &= one
    return counts.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "c.lang", "c.source", *MEASURES)
