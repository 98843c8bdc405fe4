"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words that differ by one edit agree in their first or in their second half.
The vocabulary is therefore dealt out by halves, and each task builds an
FM-index over the delimited words that it received.  The index maps a string to
the interval of suffixes that start with it and extends the string to the left;
an index of reversed words extends it to the right.  A search matches one half
exactly and goes on across the other half, allowing one error.  With a single
error no search has to turn round, so the two directions are separate tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Distinct words that a task counts before it passes them on.
HELD = 500_000
# Mean number of rows per index, and the group size from which a group is cut into blocks.
INDEX_ROWS, BLOCK = 50_000, 50_000
END, START = 0, 1


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word, n``: runs of letters with A-Z as a-z, long and frequent enough to be compared."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            words = [(w, n) for w, n in seen.items() if len(w) >= min_letters]
            return pd.DataFrame(words, columns=["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(map(itemgetter(0), RUN.finditer(text.encode().lower().decode())))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    found = docs.select("text").where(F.col("text").isNotNull()).mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SuffixIndex:
    """An FM-index over delimited words that extends matches to the left.

    ``table`` has the symbol before each suffix and the suffix's rank, in order.
    How many suffixes precede a symbol's interval is then one binary search.
    """

    def __init__(self, codes: np.ndarray):
        """``codes`` has START, symbols above it and END for each word in turn; words are distinct."""
        n = len(codes)
        ends = np.flatnonzero(codes == END)
        self.starts, at = np.flatnonzero(codes == START), np.arange(n)
        left = ends[np.searchsorted(ends, at)] - at
        rank, known = codes.astype(np.int64), 1
        while known <= left.max(initial=0):  # ranks by 1, 2, 4, ... symbols
            after = np.where(left >= known, rank[np.minimum(at + known, n - 1)] + 1, 0)
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.table = np.sort(codes[self.suffixes - 1].astype(np.int64) * n + at)

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of the strings with one more symbol before them."""
        first = symbol.astype(np.int64) * len(self.table)
        return np.searchsorted(self.table, first + low), np.searchsorted(self.table, first + high)


def near_words(words: list[str], indexed: np.ndarray, asks: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions (asking, found): words that differ by one replaced or one more letter.

    The last ``exact`` letters of an asking word must match.  Words found have its
    length or one letter more; only ``indexed`` words are found.
    """
    joined = "".join(f"\x01{w}\x00" for w in words)
    letters, codes = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
    ends = np.flatnonzero(codes == END)
    size = np.diff(ends, prepend=-1) - 2
    index = SuffixIndex(codes[np.repeat(indexed, size + 2)])
    listed = np.flatnonzero(indexed)
    found = []

    def letter(word: np.ndarray, place: np.ndarray) -> np.ndarray:
        return codes[ends[word] - size[word] + place]

    def narrowed(word, place, low, high, symbol):
        low, high = index.extended(symbol, low, high)
        some = low < high
        return word[some], place[some] - 1, low[some], high[some]

    def finish(word, place, low, high):
        """Match the rest exactly, back to the start of a word."""
        while len(word):
            whole = place < 0
            low_end, high_end = index.extended(np.full(whole.sum(), START), low[whole], high[whole])
            hit = low_end < high_end
            begins = index.suffixes[low_end[hit]]
            found.append(np.stack([word[whole][hit], listed[np.searchsorted(index.starts, begins)]]))
            word, place, low, high = (x[~whole] for x in (word, place, low, high))
            word, place, low, high = narrowed(word, place, low, high, letter(word, place))

    for word in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // 20_000):
        place, low, high = size[word] - 1, np.zeros(len(word), np.int64), np.full(len(word), len(listed))
        while len(word):
            inexact = place < size[word] - exact[word]
            # Where only the word itself is left, there is nothing to find.
            more = ~inexact | (high - low > indexed[word])
            word, place, low, high, inexact = (x[more] for x in (word, place, low, high, inexact))
            expected = np.where(place >= 0, letter(word, np.maximum(place, 0)), START)
            at = np.flatnonzero(inexact)
            for symbol in range(START + 1, len(letters)):
                other = at[expected[at] != symbol]
                w, p, a, b = narrowed(word[other], place[other], low[other], high[other], np.full(len(other), symbol))
                finish(w, p + 1, a, b)  # one letter more
                finish(w[p >= -1], p[p >= -1], a[p >= -1], b[p >= -1])  # another letter
            going = place >= 0
            word, place, low, high = narrowed(*(x[going] for x in (word, place, low, high)), expected[going])
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 2


def _halved(words: DataFrame, min_letters: int) -> DataFrame:
    """Every word once per half that a near word may share with it.

    ``short`` is the length of the shorter word of a pair.  ``spelled`` ends in the
    half that must match, so for first halves it is the word backwards.
    """
    length, short = F.length("word"), F.col("short")
    first = F.floor(short / 2).cast("int")
    sides = F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelled"), (short - first).alias("exact")),
                    F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelled"), first.alias("exact")))
    rows = words.select("word", "n", F.explode(F.filter(F.array(length, length - 1), lambda k: k >= min_letters)).alias("short"))
    return rows.select("n", "short", F.inline(sides)).withColumn("half", F.right("spelled", F.col("exact")))


def near_pairs(words: DataFrame, min_letters: int) -> DataFrame:
    """``word, near, near_n`` for all pairs of words that are one edit apart, in both directions.

    Groups of one half with more than BLOCK words are cut into blocks, and every
    block of searches visits every block of the group, so no index grows with the
    data and no pair is lost.
    """
    key = ["short", "backwards", "half"]
    rows = _halved(words, min_letters).checkpoint()
    sizes = rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, last = F.pmod(F.xxhash64("spelled"), F.col("blocks")).cast("int"), F.col("blocks") - 1
    asks = F.length("spelled") == F.col("short")
    visits = F.transform(F.sequence(F.lit(0), last), lambda b: F.struct(b.alias("index"), own.alias("search")))
    visited = F.transform(F.sequence(F.lit(0), last), lambda b: F.struct(own.alias("index"), b.alias("search")))
    cut = rows.join(sizes.where(F.col("blocks") > 1), key, "left").fillna(1, ["blocks"])
    cut = cut.select(*key, "spelled", "exact", "n", own.alias("own"), asks.alias("asks"), F.inline(
        F.when(asks, F.array_union(visits, visited)).otherwise(visited)))
    indexes = 1 + rows.count() // INDEX_ROWS
    cut = cut.select("backwards", "spelled", "exact", "n", "short", "index", "search", (F.col("index") == F.col("own")).alias("indexed"),
                     (F.col("asks") & (F.col("search") == F.col("own"))).alias("asks"),
                     F.pmod(F.xxhash64(*key, "index", "search"), F.lit(indexes)).alias("task"))

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (backwards, short, _, _), part in rows.groupby(["backwards", "short", "index", "search"]):
            words, n = part["spelled"].tolist(), part["n"].to_numpy()
            a, b = near_words(words, *(part[c].to_numpy() for c in ("indexed", "asks", "exact")))
            if backwards:
                words = [w[::-1] for w in words]
            first = short // 2
            # What agrees in both halves is found in both directions, and counts in one.
            pairs = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if backwards or words[x][:first] != words[y][:first]]
            out += [(words[x], words[y], n[y]) for x, y in pairs]
            out += [(words[y], words[x], n[x]) for x, y in pairs if len(words[y]) > short]
        return pd.DataFrame(out, columns=["word", "near", "near_n"])

    return cut.groupBy("task").applyInPandas(searched, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` after following ``word, form`` to the last form.

    Each round jumps from a form to that form's form, so chains halve.  Forms are
    ever more frequent, so there are no circles.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the vocabulary with each word's usual spelling.

    Words are one edit apart if one letter inserted, deleted or replaced turns one
    into the other; ``n_near`` counts such words.  ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs ``ratio`` times as often
    as the word, else null.  ``root`` follows the forms to the last one.  Null texts
    have no words, repeated rows count again, and an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_letters, min_count).checkpoint()
    near = near_pairs(words, min_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    table = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = _roots(table.where(F.col("form").isNotNull()))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
