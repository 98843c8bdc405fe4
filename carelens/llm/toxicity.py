"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

With grades 0..K, the model is P(grade <= j) = sigmoid(threshold_j - w.x): one
weight vector for all grades and ordered thresholds between them.  The features
are counts of the words that tell toxic from clean documents.  The expected
grade is the severity.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import packed
from carelens.session import checkpoint_dir

# About how many labelled documents the model is fitted on.
SAMPLE_ROWS = 20_000
LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, cut at every ASCII character that is no letter."""
    return (text or "").encode().lower().translate(LETTERS).split()


@dataclass
class OrdinalModel:
    """Weights per word and ascending thresholds between the grades."""
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        """P(grade > j) for every threshold j."""
        found = Counter(filter(self.weights.__contains__, words_of(text)))
        score = sum(self.weights[w] * np.log1p(n) for w, n in found.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit_ordinal(rows: list[Counter], grades: np.ndarray, l2: float = 1e-5, steps: int = 600,
                rate: float = 0.05) -> OrdinalModel:
    """Fit by Adam on the mean log-likelihood; ``rows`` hold the feature counts per document."""
    names = sorted({w for row in rows for w in row})
    place = {w: i for i, w in enumerate(names)}
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.array([place[w] for r in rows for w in r], np.int64)
    val = np.log1p(np.array([n for r in rows for n in r.values()], float))
    top, m = int(grades.max()), len(rows)
    share = np.array([np.mean(grades <= j) for j in range(top)]).clip(1e-6, 1 - 1e-6)
    base = np.log(share / (1 - share))
    # Thresholds are a first value and positive gaps, which keeps them in order.
    x = np.concatenate([np.zeros(len(names)), base[:1], np.log(np.diff(base).clip(1e-3))])
    moment, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[:len(names)], np.exp(x[len(names) + 1:])
        cuts = np.concatenate(([-np.inf], x[len(names)] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(row, val * w[col], m)
        with np.errstate(over="ignore"):
            low, high = (1 / (1 + np.exp(-(cuts[grades + i] - score))) for i in (0, 1))
        p = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / p, low * (1 - low) / p
        by_cut = (np.bincount(grades + 1, d_high, top + 2) - np.bincount(grades, d_low, top + 2))[1:-1] / m
        tail = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([np.bincount(col, val * (d_low - d_high)[row], len(names)) / m - l2 * w,
                               tail[:1], tail[1:] * gaps])
        moment, square = 0.9 * moment + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        x += rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(x[len(names) + 1:])
    return OrdinalModel(dict(zip(names, x[:len(names)].tolist())),
                        x[len(names)] + np.concatenate(([0.0], np.cumsum(gaps))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit on about ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Toxic documents are graded
    2 if they have more telling words than the median toxic document, else 1.
    Without labels of both kinds there is nothing to learn and the result is None.
    The chosen labels, bounded by ``sample_rows``, are broadcast, so no text is shuffled.
    """
    checkpoint_dir(docs.sparkSession)
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20))
    pairs = docs.select("doc_id", "text").where(chosen).join(F.broadcast(labels.where(chosen)), "doc_id")

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode("utf-8", "replace") for w in words_of(t)] for t in texts], dtype=object)

    rows = pairs.select("toxic", split("text").alias("words")).checkpoint()
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not total.get(0) or not total.get(1):
        return None
    seen = rows.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    p, q = F.col("bad") / total[1], F.col("good") / total[0]
    both = (F.col("bad") + F.col("good")) / (total[0] + total[1])
    spread = F.sqrt(both * (1 - both) * (1 / total[0] + 1 / total[1]))
    telling = (seen.where((F.col("bad") + F.col("good") >= 3) & (both < 1)).withColumn("z", (p - q) / spread)
               .where(F.abs("z") > 5).collect())
    sign = {r["word"]: r["z"] > 0 for r in telling}

    @F.pandas_udf("array<string>")
    def found(batch: pd.Series) -> pd.Series:
        return pd.Series([[w for w in words if w in sign] for words in batch], dtype=object)

    sample = rows.select("toxic", found("words").alias("words")).collect()
    counts = [Counter(w.encode() for w in r["words"]) for r in sample]
    amount = np.array([sum(np.log1p(n) for w, n in row.items() if sign[w.decode()]) for row in counts])
    toxic = np.array([r["toxic"] for r in sample])
    grades = np.where(toxic == 1, 1 + (amount > np.median(amount[toxic == 1])), 0)
    return fit_ordinal(counts, grades)


def severity(docs: DataFrame, model: OrdinalModel | None, bound: float = 0.5) -> DataFrame:
    """``doc``, ``severity`` (the expected grade), ``p_toxic`` (above grade 0) and ``toxic``.

    Null and empty texts are scored by the thresholds alone.  Without a model all
    three are null.  Whole texts are scored where they are read.
    """
    @F.pandas_udf("severity double, p_toxic double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"severity": np.nan, "p_toxic": np.nan}, index=texts.index)
        above = np.array([model.probabilities(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": above.sum(axis=1), "p_toxic": above[:, 0]})

    rows = packed(docs, made=scored(docs["text"])).select("doc", F.nanvl("made.severity", F.lit(None).cast("double")).alias(
        "severity"), F.nanvl("made.p_toxic", F.lit(None).cast("double")).alias("p_toxic"))
    return rows.withColumn("toxic", F.col("p_toxic") > bound)
