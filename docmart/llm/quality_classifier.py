"""Document quality from statistics of the text, by histogram gradient-boosted trees.

The statistics describe form, not topic: shares of character classes, lengths of words and lines,
repetition. The trees are fitted on a bounded sample of labelled documents and travel to the
executors as a few small arrays; scoring every document is then one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.boosted_trees import BoostedTrees, fit
from docmart.llm.corpus import labelled_sample

TRAINING_ROWS = 20_000

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "#*$%&|<>",
            ".,;:", "!?", "\"'()[]{}=_/\\-+@~^`")
_IS_CLASS = np.array([[chr(b) in c for c in _CLASSES] for b in range(256)], dtype=float)
_WIDTH = len(_CLASSES) + 12


def text_statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; an empty or missing text has zeros throughout."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    if not words:
        return [0.0] * _WIDTH
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *(counts @ _IS_CLASS / len(data)),
        np.log1p(len(words)), lengths.mean(), lengths.std(), float(lengths.max()), distinct / len(words),
        pairs / max(1, len(words) - 1), (distinct + 1) / (len(words) + 1) ** 0.8, np.log1p(len(lines)),
        len(set(lines)) / len(lines), len(words) / len(lines), -float(shares @ np.log2(shares)),
        float(np.bincount(np.minimum(lengths, 63)).max() / len(words)),
    ]


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), _WIDTH)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learn from about ``training_rows`` labelled documents; only their statistics reach the driver."""

    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)), index=texts.index)

    sample = labelled_sample(docs, labels, label, training_rows).select(
        "doc_id", F.struct("label", statistics_of("text").alias("x")).alias("row"))
    rows = sample.groupBy("doc_id").agg(F.min("row").alias("row")).select("row.label", "row.x").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), _WIDTH)
    return fit(x, rows["label"].to_numpy(dtype=float))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability that a text is of good quality. Missing and empty texts get the score of a text
    whose statistics are all zero."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_statistics(texts)), index=texts.index)

    return score(text)
