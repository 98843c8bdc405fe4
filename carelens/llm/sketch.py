"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

Whether a shingle is kept depends on its hash alone.  Two sketches therefore
sample the same shingles, whatever the sizes of their texts: the overlap of a
page with a book is estimated as well as that of two pages, and the sketch of a
union is the union of the sketches.  A text too short to have a hash below the
bound keeps its smallest one; ``merged`` applies the same rule, so merging stays
exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import packed

SHINGLE = 5
# One in two of the 32-bit hashes is kept.
BOUND = 1 << 31
# Word hashes that a worker remembers between texts.
CACHE = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word seen, computed on first use; forgets all when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _kept(hashes: np.ndarray) -> np.ndarray:
    hashes = np.unique(hashes)
    below = hashes[:np.searchsorted(hashes, BOUND)]
    return below if len(below) else hashes[:1]


def sketch(text: str | None, known: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 32-bit hashes of the text's word shingles, thinned to the bound.

    Letters A-Z count as lower case.  A text of fewer words than a shingle is one
    shingle; a text without words has an empty sketch.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(shingle, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):  # the order of words counts
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return _kept(((mixed * _STEP) >> np.uint64(32)).astype(np.uint32))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return _kept(np.concatenate([a, b]))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 if both are empty, 0 if one is."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all shingles of two texts that both have."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def to_text(hashes: np.ndarray) -> str:
    """A sketch as hexadecimal digits, eight per hash."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc`` and the sketch of its text as hexadecimal ``fingerprint``."""
    @F.pandas_udf("string")
    def sketched(texts: pd.Series) -> pd.Series:
        known = WordHashes()
        return pd.Series([to_text(sketch(t, known)) for t in texts], dtype=object)

    return packed(docs, fingerprint=sketched(docs["text"]))


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``part, guest, doc_id, text`` such that each part, in order, holds every neighbour.

    The order is by ``doc_id`` from large to small, null last, and by text among
    equal ids.  Ids are cut into ``ranges`` (by default four per shuffle
    partition, which evens out the tasks).  The first row of each range is sent to the range before it as
    well, marked as guest; the very first also follows the last.  Texts move
    once, and only one text per range moves twice.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges or 4 * tasks
    cuts = sorted({int(c) for c in docs.select("doc_id").approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else []
    above = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    # Ranges are numbered in the order of the rows: 0 has the largest ids, the last has null.
    own = F.when(docs["doc_id"].isNull(), len(cuts) + 1).otherwise(
        len(cuts) - F.size(F.filter(above, lambda c: c <= docs["doc_id"])))
    rows = docs.select(own.alias("own"), "doc_id", "text")
    firsts = {r["own"]: r["first"] for r in
              rows.groupBy("own").agg(F.max("doc_id").alias("first")).collect()}  # one row per range
    order = sorted(firsts)
    before = {p: order[i - 1] for i, p in enumerate(order)}
    places = range(len(cuts) + 2)
    first = F.get(F.array(*(F.lit(firsts.get(p)).cast("long") for p in places)), F.col("own"))
    host = F.get(F.array(*(F.lit(before.get(p)).cast("int") for p in places)), F.col("own"))
    at_home = F.struct(F.col("own").alias("part"), F.lit(False).alias("guest"))
    visiting = F.struct(host.alias("part"), F.lit(True).alias("guest"))
    both = F.when(first.eqNullSafe(F.col("doc_id")), F.array(at_home, visiting)).otherwise(F.array(at_home))
    return (rows.select(F.inline(both), "doc_id", "text")
            .repartition(tasks, "part")
            .sortWithinPartitions("part", "guest", F.col("doc_id").desc_nulls_last(), "text"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters of another."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def neighbour_likeness(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Compare each text with an edited copy and with the next document.

    The edited copy ends in the start of the next document by descending id; the
    last is followed by the first.  A null text counts as empty, a single row
    follows itself.  Among rows of one id the order is that of their texts.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, contained_in_edited double, contained_in_next double")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, last = WordHashes(), None
        for batch in batches:
            out = []
            for part, guest, doc_id, text in zip(batch["part"], batch["guest"], batch["doc_id"], batch["text"]):
                text = text or ""
                now = (part, guest, doc_id, text, sketch(text, known))
                if last is not None and last[0] == part and not last[1]:
                    out.append(row(last, now, known))
                last = now
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    def row(own: tuple, after: tuple, known: WordHashes) -> tuple:
        _, _, doc_id, text, mine = own
        changed = edited(text, after[3])
        other = sketch(changed, known)
        return (None if pd.isna(doc_id) else int(doc_id), len(text), sha256(changed.encode()).hexdigest(),
                to_text(mine), to_text(other), likeness(mine, other), likeness(mine, after[4]),
                containment(mine, other), containment(mine, after[4]))

    return with_next(docs, ranges).mapInPandas(compared, schema)
