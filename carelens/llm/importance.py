"""Importance resampling: draw the documents that look most like a target corpus.

Texts are described by hashed runs of one to three words.  A feature bucket that
is more frequent in the target than in the documents has a positive gain, and a
document's weight is the sum of its features' gains.  Random Gumbel noise, fixed
by the document's id, turns the highest scores into a sample without
replacement, with odds that follow the weights.

For the corpus counts, line breaks cut the texts into segments.  Words never
reach over a line break, so a distinct line's features are counted once and
multiplied by the line's occurrences.  Only runs that cross a line break are
counted per document; the two outer words at either end of a line are enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir

BUCKETS, LONGEST = 10_000, 3
# ASCII characters other than digits and letters part words; all others belong to them.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 10 if b == 10 else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z as a-z."""
    return (text or "").encode().translate(_PLAIN).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three consecutive words.

    A checksum can be carried on: that of a run continues the checksum of the
    run without its last word.
    """
    spaced, hashes = [b" " + w for w in words], list(map(crc32, words))
    found = [np.array(hashes, np.int64)]
    for k in range(1, LONGEST):
        hashes = list(map(crc32, spaced[k:], hashes))
        found.append(np.array(hashes, np.int64))
    return np.concatenate(found) % BUCKETS


def crossing_runs(text: str) -> list[list[bytes]]:
    """Runs of two or three words that cross a line break.

    Of a line only the outer words can belong to such a run.
    """
    edges = []
    for i, line in enumerate(text.encode().translate(_PLAIN).split(b"\n")):
        words = line.split(None, LONGEST - 1)
        if len(words) == LONGEST:  # the last piece may hold many words
            words = words[:-1] + [None] + line.rsplit(None, LONGEST - 1)[1:]
        edges += [(i, w) for w in words]
    runs = []
    for length in range(2, LONGEST + 1):
        for run in zip(*(edges[k:] for k in range(length))):
            if run[0][0] != run[-1][0] and all(w is not None for _, w in run):
                runs.append([w for _, w in run])
    return runs


def _summed(rows: DataFrame, count: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a count per bucket; every task sends one row per bucket at most."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += count(batch)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    sums = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sums[bucket] = n
    return sums


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def within(lines: pd.DataFrame) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for line, n in zip(lines["line"], lines["n"]):
            np.add.at(total, feature_buckets(words_of(line)), n)
        return total

    def across(texts: pd.DataFrame) -> np.ndarray:
        hashes = [crc32(b" ".join(run)) for text in texts["text"] for run in crossing_runs(text)]
        return np.bincount(np.array(hashes, np.int64) % BUCKETS, minlength=BUCKETS)

    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line")).groupBy("line").agg(
        F.count(F.lit(1)).alias("n"))
    return _summed(lines, within) + _summed(docs.select("text").where(F.contains("text", F.lit("\n"))), across)


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents, smoothed by one."""
    ratio = (target + 1.0) * (documents.sum() + float(BUCKETS)) / ((documents + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _ranked(scored: DataFrame, eligible: str) -> DataFrame:
    """Number the eligible rows 1, 2, 3, ... by falling ``score``, then ``doc_id``; the others follow.

    Rows are sorted over range partitions.  Only the partitions' sizes are
    gathered, so no task sees all rows.
    """
    rows = (scored.orderBy(F.desc(eligible), F.desc("score"), F.asc_nulls_first("doc_id"))
            .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", 33).cast("int")
    sizes = dict(rows.groupBy(part).count().collect())
    before = np.cumsum([0] + [sizes.get(p, 0) for p in range(max(sizes, default=0))]).tolist()
    return rows.withColumn("place", F.get(F.array(*map(F.lit, before)), part)
                           + F.col("at").bitwiseAND((1 << 33) - 1) + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with ``min_words`` words or more are drawn: those
    with the highest scores have ranks 1, 2, 3, ..., all others null.  Ties go to
    the smaller id.  A null text has no features and weight 0; a null id counts as
    an empty one and comes first among ties.  Repeated rows take part one by one.
    An empty table gives none, an empty target counts 0 everywhere.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(corpus_counts(docs), corpus_counts(target))

    @F.pandas_udf("n_words long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        out = [(len(words), int(gains[feature_buckets(words)].sum())) for words in map(words_of, texts)]
        return pd.DataFrame(out, columns=["n_words", "weight"], dtype="int64")

    n, weight = F.col("found.n_words"), F.col("found.weight")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = docs.select("doc_id", weighed("text").alias("found")).select(
        "doc_id", (n >= min_words).alias("eligible"), weight.alias("weight"),
        sum(F.greatest(n - k, F.lit(0)) for k in range(LONGEST)).cast("long").alias("n_features"),
        (weight + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score")).checkpoint()
    drawn = scored.where("eligible").count() * percent // 100
    return _ranked(scored, "eligible").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
