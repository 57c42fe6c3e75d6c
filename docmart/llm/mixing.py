"""Weighting documents so that the mixture of domains meets its targets, with soft membership.

A classifier learned from labelled documents says how likely a text belongs to each domain, so a
document may count towards several. Rates are then fitted by projected-gradient least squares:
each document's rate says how often to use it, and the expected tokens of every domain reach their
target share. Rates never fall below one use, so balancing repeats documents and loses none.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.session import materialize

TRAINING_ROWS = 8_000
#: Memberships are whole percents, so documents fall into a bounded number of cells with one rate each.
PERCENT = 100


@dataclasses.dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression over the byte histogram of a text."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def byte_histogram(text: str | None) -> np.ndarray:
    """Square roots of the shares of the 256 byte values, letters in lower case, and a constant."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    return np.append(np.sqrt(np.bincount(data, minlength=256) / max(1, len(data))), 1.0)


def fit_domains(labelled: DataFrame, domains: list[str], rows: int = TRAINING_ROWS) -> DomainClassifier:
    """Learn from about ``rows`` rows of ``labelled`` (text, domain), chosen by a hash of their text.

    Rows of other domains and without a text take no part. Without rows, all domains are equally
    likely for every text.
    """

    @F.pandas_udf("array<double>")
    def histogram(texts: pd.Series) -> pd.Series:
        return pd.Series([byte_histogram(t) for t in texts], index=texts.index)

    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    # Equal texts hash alike, so copies are reduced to one before anything is gathered.
    chosen = (known.select("text", "domain", F.xxhash64("text").alias("at"))
              .where(F.pmod("at", F.lit(1 << 30)) < int(share * (1 << 30)))
              .select("at", F.struct("domain", histogram("text").alias("x")).alias("row"))
              .groupBy("at").agg(F.min("row").alias("row")).select("row.*").toPandas())
    weights = np.zeros((257, len(domains)))
    if len(chosen):
        x = np.array(chosen["x"].tolist())
        y = (chosen["domain"].to_numpy()[:, None] == np.array(domains, dtype=object)).astype(float)
        model = DomainClassifier(tuple(domains), weights)
        for _ in range(600):
            weights += 4.0 * x.T @ (y - model.posteriors(x)) / len(x) - 1e-4 * weights
    return DomainClassifier(tuple(domains), weights)


def membership(model: DomainClassifier, text: Column) -> Column:
    """struct(tokens, percents): white-space tokens of a text and its domains' shares in whole
    percents that add up to 100. A missing text has no tokens."""

    @F.pandas_udf("tokens long, percents array<int>")
    def of(texts: pd.Series) -> pd.DataFrame:
        x = np.array([byte_histogram(t) for t in texts]).reshape(len(texts), 257)
        exact = model.posteriors(x) * PERCENT
        whole = np.floor(exact).astype(np.int64)
        missing = PERCENT - whole.sum(axis=1, keepdims=True)
        order = np.argsort(np.argsort(whole - exact, axis=1, kind="stable"), axis=1)
        return pd.DataFrame({"tokens": [len((t or "").split()) for t in texts],
                             "percents": list((whole + (order < missing)).astype(np.int32))}, index=texts.index)

    return of(text)


@dataclasses.dataclass(frozen=True)
class Rates:
    """Fitted rates as the gradient steps that lead to them: a document's rate follows from its
    membership alone."""

    steps: tuple[tuple[float, ...], ...]
    least: float

    def of(self, percents: Column) -> Column:
        """The rate of documents with these membership percents."""
        history = F.array(*(F.array(*map(F.lit, s)) for s in self.steps)).cast("array<array<double>>")
        fall = lambda step: F.aggregate(F.zip_with(percents, step, lambda p, g: p * g / PERCENT), F.lit(0.0),
                                        lambda a, b: a + b)
        return F.aggregate(history, F.lit(1.0), lambda r, step: F.greatest(
            F.lit(self.least), r - fall(step)))


def fit_rates(members: DataFrame, targets: Mapping[str, float], least: float = 1.0, rounds: int = 60,
              close: float = 1e-3) -> Rates:
    """Projected-gradient least squares over ``members`` (tokens, percents).

    Minimizes the squared relative gaps between each domain's expected tokens and its target, with
    rates of ``least`` or more. The targets are scaled to the smallest total that takes nothing
    away from any domain. Each round is one aggregation; a sum per domain is all that returns.
    """
    aims = np.array([targets[d] for d in targets], dtype=float) / sum(targets.values())
    cells = materialize(members.where("tokens > 0").groupBy("percents").agg(F.sum("tokens").alias("tokens")))

    def totals(rate: Column) -> np.ndarray:
        weight = F.col("tokens") * rate / PERCENT
        row = cells.agg(*(F.sum(weight * F.col("percents")[k]) for k in range(len(aims)))).first()
        return np.array([x or 0.0 for x in row])

    start = totals(F.lit(1.0))
    fit = Rates((), least)
    if not start.sum():
        return fit
    present = start > 0
    goal = aims * (start[present] / aims[present]).max()
    scale, now = np.where(present, start, 1.0), start
    for _ in range(rounds):
        gap = np.where(present, (now - goal) / scale, 0.0)
        if np.abs(gap).max() <= close:
            break
        fit = dataclasses.replace(fit, steps=(*fit.steps, tuple(map(float, gap))))
        new = totals(fit.of(F.col("percents")))
        if np.abs(new - now).max() <= close * 0.01 * start.sum():
            break
        now = new
    return fit


def copies(rate: Column, key: Column) -> Column:
    """Whole uses of a document: its rate, rounded up or down by a hash of ``key`` so that the mean
    over documents is the rate itself."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")
