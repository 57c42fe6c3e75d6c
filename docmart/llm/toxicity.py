"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is toxic if at least one of its sentences is. A sentence's
probability is logistic in its words, and a document's is the noisy-or of its sentences. Only
documents are labelled, yet the fitted weights score single sentences, which locates the offence.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.corpus import labelled_sample
from docmart.session import materialize

TRAINING_ROWS = 20_000
FOUND_AT = 0.5
#: Bytes of a word that make its stem.
STEM = 6

_ENDS = b".!?\n"
_FOLD = bytes(ord("\n") if b in _ENDS else b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
              for b in range(256))


@dataclasses.dataclass(frozen=True)
class SentenceModel:
    """Word weights and the bias of the logistic sentence score."""

    bias: float
    weights: dict[bytes, float]

    def sentences(self, text: str | None) -> Iterator[tuple[int, int, float]]:
        """(start byte, end byte, probability) of each sentence with a word that carries weight."""
        start = 0
        for part in folded(text).split(b"\n"):
            words = self.weights.keys() & terms(part)
            if words:
                z = self.bias + sum(self.weights[w] for w in words)
                yield start, start + len(part), float(1 / (1 + np.exp(-np.clip(z, -40, 40))))
            start += len(part) + 1

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; those without a weighted word add nothing, so a long clean
        text isn't suspect for its length."""
        if self.weights.keys().isdisjoint(terms(folded(text))):
            return 0.0
        return float(1 - np.prod([1 - p for _, _, p in self.sentences(text)]))

    def offending(self, text: str | None) -> list[dict]:
        """The sentences whose own probability is at least one half, with their texts."""
        data = (text or "").encode("utf-8", "replace")
        return [{"sentence": data[a:b].decode("utf-8", "replace").strip(), "probability": p}
                for a, b, p in self.sentences(text) if p >= FOUND_AT]


def folded(text: str | None) -> bytes:
    """The text's bytes, one for one: letters in lower case, sentence ends as line feeds, other
    ASCII characters as spaces."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


def terms(part: bytes) -> set[bytes]:
    """The distinct words of folded text, and the stems of the longer ones, so that a word counts in all its
    endings. A stem ends in a hyphen, which no word has."""
    words = set(part.split())
    return words | {w[:STEM] + b"-" for w in words if len(w) > STEM}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of documents per word and label, handed on whenever the table grows large."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        words = list(seen[0].keys() | seen[1].keys())
        out = pa.record_batch({"word": pa.array(words, pa.binary()),
                               "clean": pa.array([seen[0][w] for w in words], pa.int64()),
                               "toxic": pa.array([seen[1][w] for w in words], pa.int64())})
        seen[0].clear()
        seen[1].clear()
        return out

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            seen[label.as_py()].update(terms(folded(text.as_py())))
            if len(seen[0]) + len(seen[1]) > 300_000:
                yield flush()
    yield flush()


def _telling_words(sample: DataFrame) -> list[bytes]:
    """All words that toxic documents hold more often than chance explains.

    If a word had nothing to do with toxicity, its documents would be toxic as often as others are. The
    chance of a surplus like the one seen is then at most exp(-evidence), so among all words less than one
    is expected to get here by luck.
    """
    counts = materialize(sample.mapInArrow(_count_words, "word binary, clean long, toxic long")
                         .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    toxic, clean = (sample.where(F.col("label") == k).count() for k in (1, 0))
    if not toxic or not clean:
        return []
    share, both = toxic / (toxic + clean), F.col("toxic") + F.col("clean")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / (both * expected))).otherwise(0.0)
    evidence = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    telling = counts.where((F.col("toxic") > both * share) & (evidence > F.log(F.lit(float(max(2, counts.count()))))))
    return sorted(bytes(r.word) for r in telling.select("word").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 training_rows: int = TRAINING_ROWS) -> SentenceModel:
    """Learn from about ``training_rows`` labelled documents, by their telling words. Only the indexes of
    those words reach the driver, sentence by sentence."""
    sample = labelled_sample(docs, labels, label, training_rows)
    words = _telling_words(sample)
    index = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("array<array<int>>")
    def bags(texts: pd.Series) -> pd.Series:
        found = lambda part: sorted(index[w] for w in index.keys() & terms(part))
        return texts.map(lambda t: [x for x in map(found, folded(t).split(b"\n")) if x])

    rows = (sample.select("doc_id", F.struct("label", bags("text").alias("bags")).alias("row"))
            .groupBy("doc_id").agg(F.min("row").alias("row")).select("row.label", "row.bags").toPandas())
    bias, weights = fit_bags(rows["bags"].tolist(), rows["label"].to_numpy(dtype=float), len(words))
    return SentenceModel(bias, {w: float(x) for w, x in zip(words, weights, strict=True) if x})


def fit_bags(docs: list, y: np.ndarray, size: int, rounds: int = 400, step: float = 0.1,
             sparsity: float = 2e-4) -> tuple[float, np.ndarray]:
    """Maximum-likelihood weights for noisy-or over sentences, by Adam with an L1 shrinkage that
    sets the weights of uninformative words to zero."""
    doc = np.array([d for d, bags in enumerate(docs) for _ in bags], dtype=np.int64)
    flat = [bag for bags in docs for bag in bags]
    word = np.array([w for bag in flat for w in bag], dtype=np.int64)
    sentence = np.repeat(np.arange(len(flat)), [len(b) for b in flat])
    params, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    params[-1] = -4.0
    if not len(word) or len(np.unique(y)) < 2:
        return -4.0, params[:-1]
    for t in range(1, rounds + 1):
        z = params[-1] + np.bincount(sentence, params[word], len(flat))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        safe = np.bincount(doc, np.log1p(-p), len(y))
        toxic = np.clip(-np.expm1(safe), 1e-9, 1.0)
        pull = np.where(y > 0, (1 - toxic) / toxic, -1.0)[doc] * p
        grad = np.append(np.bincount(word, pull[sentence], size), pull.sum()) / len(y)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        params += step * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-4)
        params[:-1] = np.sign(params[:-1]) * np.maximum(np.abs(params[:-1]) - step * sparsity * 50, 0)
        params[-1] = min(params[-1], -2.0)
    return float(params[-1]), params[:-1]


def toxicity(model: SentenceModel, text: Column) -> Column:
    """struct(score, offending): the document's probability and its offending sentences. Missing
    and empty texts score 0."""

    @F.pandas_udf("score double, offending array<struct<sentence: string, probability: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores = [model.score(t) for t in texts]
        return pd.DataFrame({"score": scores, "offending": [
            model.offending(t) if s > 0 else [] for t, s in zip(texts, scores, strict=True)]})

    return judge(text)
