"""Substring dedup: passages of ``width`` words that occur earlier are cut out.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Spark deals
the hashes out by value, so all copies of a window meet in one task, which
counts them and marks every copy but the first.  Marked windows that touch or
overlap merge into maximal intervals, and those leave the text.

A task first looks for repeats among the texts it has at hand and sends each
hash once, so a passage that a third of all documents share reaches its task a
few times per million words only.  Windows travel in packed arrays, about ten
bytes each.  Hashes have 64 bits: among 10^9 windows about one in 10^10 is
taken for a repeat by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.sketch import WordHashes
from carelens.llm.text import packed
from carelens.session import checkpoint_dir

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Characters of text whose windows are compared at once, and whose windows a bucket receives.
PORTION, BUCKET = 2_000_000, 12_000_000
# Removal intervals are broadcast up to this estimated size; beyond it the texts are shuffled.
BROADCAST_BYTES = 64 << 20
# Stands for a null id, which comes before all others.
NO_ID = -(1 << 63)
GAP = 1 << 32


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``width`` word hashes, modulo 2^64.

    A running sum of word * BASE^place gives any window by one subtraction; the
    inverse power then takes its place out again.
    """
    n = len(words)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = (np.cumprod(np.full(n, b, np.uint64)) for b in (BASE, INVERSE))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)))
    mixed = (total[width:] - total[:-width]) * down[:n - width + 1]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)


def _squeezed(values: np.ndarray) -> bytes:
    """The bytes of an array by significance, so that the many zeros compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _restored(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _own(docs: DataFrame) -> Column:
    """What tells documents apart, in their order: the id, then a hash of the text."""
    return F.struct(F.coalesce(docs["doc_id"], F.lit(NO_ID)).cast("long").alias("id"),
                    F.xxhash64(docs["text"]).alias("digest"))


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values that occur more than once, in stable order of value, and where each value starts."""
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    return at, np.append(True, hashes[at[1:]] != hashes[at[:-1]])[:len(at)]


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in pieces of about PORTION characters, without repeated rows, in document order."""
    for batch in batches:
        batch = batch.drop_duplicates(["id", "digest"])
        piece = batch["text"].str.len().cumsum() // PORTION
        for _, rows in batch.groupby(piece, sort=False):
            yield rows.sort_values(["id", "digest"])


def dealt_windows(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """The windows of all texts, packed by portion of text and bucket of hashes.

    ``id, digest, first`` describe a portion's documents and where they start,
    ``place`` has the steps from window to window and ``hash`` their hashes.  A
    row without ``hash`` has windows that are known to have an earlier copy.
    """
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for rows in _portions(batches):
            texts = [np.array([*map(known.__getitem__, text.encode().split())], np.uint64) for text in rows["text"]]
            sizes = np.array([len(words) for words in texts], np.int64)
            first = np.cumsum(sizes) - sizes
            hashes = window_hashes(np.concatenate(texts), width)
            # A window must end within its document.
            place = np.flatnonzero(np.arange(len(hashes)) + width <= np.repeat(first + sizes, sizes)[:len(hashes)])
            hashes = hashes[place]
            at, starts = _repeats(hashes)
            later = np.sort(at[~starts])
            alone = np.ones(len(place), bool)
            alone[later] = False
            ids, digests = rows["id"].to_numpy(np.int64), rows["digest"].to_numpy(np.int64)

            def row(bucket: int, place: np.ndarray, hashes: np.ndarray | None) -> tuple:
                used = np.unique(np.searchsorted(first, place, "right") - 1)
                return (bucket, *map(_squeezed, (ids[used], digests[used], first[used], np.diff(place, prepend=0))),
                        None if hashes is None else _squeezed(hashes))

            out = []
            if len(later):
                out.append(row(int(digests[0] % buckets), place[later], None))
            place, hashes = place[alone], hashes[alone]
            bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                part = order[cuts[b]:cuts[b + 1]]
                out.append(row(b, place[part], hashes[part]))
            if out:
                yield pd.DataFrame(out, columns=["bucket", "id", "digest", "first", "place", "hash"])

    rows = docs.select(_own(docs).alias("own"), "text").where(F.length("text") > 0).select("own.*", "text")
    return rows.mapInPandas(dealt, "bucket int, id binary, digest binary, first binary, place binary, hash binary")


def later_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """``id, digest, start`` of the windows of one bucket that have an earlier copy."""
    sure = rows["hash"].isna().to_numpy()
    rows = pd.concat([rows[~sure], rows[sure]])
    ids, digests, first, place = [], [], [], []
    for k, (i, d, f, p) in enumerate(zip(rows["id"], rows["digest"], rows["first"], rows["place"])):
        ids.append(_restored(i, np.int64))
        digests.append(_restored(d, np.int64))
        first.append(_restored(f, np.int64) + k * GAP)
        place.append(np.cumsum(_restored(p, np.int64)) + k * GAP)
    ids, digests, first, place = map(np.concatenate, (ids, digests, first, place))
    hashes = np.concatenate([_restored(h, np.uint64) for h in rows["hash"][:(~sure).sum()]] or [np.zeros(0, np.uint64)])
    at, _ = _repeats(hashes)
    found = np.concatenate((at, np.arange(len(hashes), len(place))))
    doc = np.searchsorted(first, place[found], "right") - 1
    out = pd.DataFrame({"id": ids[doc], "digest": digests[doc], "start": place[found] - first[doc]})
    # Rows that repeat a document say the same; they aren't copies of each other.
    some = out[:len(at)].assign(hash=hashes[at]).drop_duplicates().sort_values(["hash", "id", "digest", "start"])
    return pd.concat([some[some["hash"].duplicated()].drop(columns="hash"), out[len(at):]])


def maximal_intervals(windows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Windows ``id, digest, start`` that touch or overlap, joined to intervals with an exclusive ``end``."""
    rows = windows[["id", "digest", "start"]].sort_values(["id", "digest", "start"], ignore_index=True)
    ids, digests, start = (rows[c].to_numpy() for c in ("id", "digest", "start"))
    apart = (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1]) | (np.diff(start) > width)
    begins, ends = np.append(True, apart), np.append(apart, True)
    return rows[begins].assign(end=rows["start"][ends].to_numpy() + width)


def repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``own`` and ``removed``: per document the intervals of words whose windows occur earlier too.

    Windows are judged on the texts as they come in.  Earlier means in a document
    with a smaller id (null first, texts of one id in the order of their hashes),
    or further up in the same one.
    """
    checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET
    windows = dealt_windows(docs, width, buckets).groupBy("bucket").applyInPandas(
        later_copies, "id long, digest long, start int")
    spans = windows.groupBy(F.pmod(F.xxhash64("id", "digest"), F.lit(buckets))).applyInPandas(
        lambda rows: maximal_intervals(rows, width), "id long, digest long, start int, end int")
    return (spans.groupBy(F.struct("id", "digest").alias("own"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")).checkpoint())


def drop_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``doc``, its ``n_words``, the ``text`` that is left and the ``removed`` intervals of word numbers.

    The remaining words are joined by one space.  A null text stays null and has
    no words; an empty one stays empty.  Rows that repeat an id and a text are one
    document and get the same result.  An empty table gives none.
    """
    removed = repeated_passages(docs, width)
    size = removed.agg(F.sum(32 + 8 * F.size("removed"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        removed = F.broadcast(removed)

    @F.pandas_udf("n_words long, text string")
    def shortened(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends):
            words = (text or "").encode().split()
            n = len(words)
            for a, b in zip(reversed(start), reversed(end)):
                del words[a:b]
            out.append((n, None if text is None else b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "text"])

    none = F.array().cast("array<struct<start:int,end:int>>")
    df = packed(docs, own=_own(docs), text=docs["text"]).join(removed, "own", "left")
    df = df.select("doc", "text", F.coalesce("removed", none).alias("removed"))
    return df.select("doc", shortened("text", "removed.start", "removed.end").alias("left"), "removed").select(
        "doc", "left.n_words", "left.text", "removed")
