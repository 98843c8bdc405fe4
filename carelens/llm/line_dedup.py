"""Line dedup: repeated runs of lines lose their later copies.

Every line becomes an id, and a text a sequence of ids.  The suffixes of all
sequences are ranked by prefix doubling: once they are ranked by their first k
lines, the pair (rank here, rank k lines on) ranks them by their first 2k.  A
suffix whose pair occurs once has no longer repeat and drops out, so the table
shrinks from round to round.

Suffixes that share a prefix form an interval of the suffix array, and two equal
ranks that overlap name a prefix of any length.  A run counts as repeated if it
has ``min_words`` words.  Such a run is covered by its shortest prefixes and
suffixes of that many words, so those are looked up for every line: the first
copy in document order stays, all later ones are deleted.  As a line has at least
one word, log2(min_words) rounds of doubling are enough for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.hot_keys import join_counted
from carelens.llm.text import packed, settled, word_count
from carelens.session import checkpoint_dir

HAS_WORD = r"[^\x20\x09-\x0D]"
GAP = 1 << 32


def _ranked(keys: DataFrame, *by: str) -> DataFrame:
    """Number distinct rows in their sort order: ``rank``, increasing but with gaps.

    Rows are sorted over range partitions, whose numbers and row places make up
    the id.
    """
    return (keys.repartitionByRange(*by).sortWithinPartitions(*by)
            .withColumn("rank", F.monotonically_increasing_id()))


def _repeated(rows: DataFrame, *by: str) -> DataFrame:
    """Ranks of the values that occur more than once; counted on the map side first."""
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("copies"))
    return _ranked(counts.where(F.col("copies") > 1).select(*by), *by)


def _own(docs: DataFrame) -> Column:
    """What tells documents apart: the id and the text, so rows that repeat both are one."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("digest"))


def suffix_ranks(docs: DataFrame, depth: int) -> list[DataFrame]:
    """Suffix ranks by the first 1, 2, 4, ... lines, up to ``depth`` lines.

    Rows are ``own, line, n_words, rank``, for the suffixes whose first lines
    occur elsewhere too.  Lines without a word are passed over.  Each round is
    written to the shared checkpoint folder.
    """
    checkpoint_dir(docs.sparkSession)
    worded = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(HAS_WORD))
    lines = (docs.select(_own(docs).alias("own"), docs["text"].alias("text"))
             .select("own", F.posexplode(worded).alias("line", "content"))
             .select("own", "line", word_count(F.col("content")).cast("int").alias("n_words"),
                     F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b")))
    level = (lines.join(_repeated(lines, "a", "b"), ["a", "b"]).select("own", "line", "n_words", "rank")
             .dropDuplicates(["own", "line"]).checkpoint())
    levels, length = [level], 1
    while 2 * length <= depth:
        there = Window.partitionBy("own").orderBy("line").rangeBetween(length, length)
        pairs = level.withColumn("then", F.first("rank").over(there)).where(F.col("then").isNotNull())
        pairs = pairs.withColumnRenamed("rank", "here")
        level = (pairs.join(_repeated(pairs, "here", "then"), ["here", "then"])
                 .select("own", "line", "n_words", "rank").checkpoint())
        levels.append(level)
        length *= 2
    return levels


def shortest_runs(line: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Index ranges (first, last) of the shortest runs of ``min_words`` words from and up to each line.

    ``line`` has ascending line numbers; a run does not reach over a gap.
    """
    n, total = len(line), np.concatenate(([0], np.cumsum(words)))
    at = np.arange(n)
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    first = np.searchsorted(total, total[1:] - min_words, "right") - 1
    runs = np.concatenate([np.stack([at, last]), np.stack([first, at])], axis=1)
    runs = runs[:, (runs[0] >= 0) & (runs[1] < n)]
    return np.unique(runs[:, line[runs[1]] - line[runs[0]] == runs[1] - runs[0]], axis=1)


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``own, first, last``: line runs of ``min_words`` words or more that have an earlier copy.

    Documents are in the order of their ids, null first.  Per run only the first
    copy is looked up, by an aggregation that combines on the map side, and the
    copies of a very common run are compared with it where they are.
    """
    levels = suffix_ranks(docs, min_words)
    depth = len(levels)
    rows = levels[0].withColumn("level", F.lit(0))
    for k, level in enumerate(levels[1:], 1):
        rows = rows.unionByName(level.withColumn("level", F.lit(k)))
    fields = ["line", "n_words", "rank", "level"]
    texts = rows.groupBy("own").agg(*(F.collect_list(c).alias(c) for c in fields))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            line, words, rank, level = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in fields)
            # Documents follow each other with wide gaps, which no run reaches over.
            place = np.repeat(np.arange(len(batch)), batch["line"].map(len)) * GAP + line
            order = np.lexsort((place, level))
            place, words, rank, level = place[order], words[order], rank[order], level[order]
            n = int(np.searchsorted(level, 1))
            ranks = np.full((depth, n), -1, np.int64)
            ranks[level, np.searchsorted(place[:n], place)] = rank
            first, last = shortest_runs(place[:n], words[:n], min_words)
            k = np.frexp(last - first + 1)[1] - 1
            start, end = ranks[k, first], ranks[k, last + 1 - (1 << k)]
            found = (start >= 0) & (end >= 0)
            first, last = place[first[found]], place[last[found]]
            own = batch[["doc_id", "digest"]].astype({"doc_id": "Int64"}).iloc[first // GAP].reset_index(drop=True)
            yield own.assign(first=first % GAP, last=last % GAP, start=start[found], end=end[found])

    runs = texts.select("own.*", *fields).mapInPandas(
        named, "doc_id long, digest long, first int, last int, start long, end long")
    runs = runs.select(F.struct("doc_id", "digest").alias("own"), "first", "last", "start", "end",
                       (F.col("last") - F.col("first")).alias("length")).checkpoint()
    name = ["length", "start", "end"]
    earliest = runs.groupBy(*name).agg(F.min(F.struct("own", "first")).alias("kept"), F.count(F.lit(1)).alias("copies"))
    return (join_counted(runs, earliest.where(F.col("copies") > 1).checkpoint(), name)
            .where(F.struct("own", "first") != F.col("kept")).select("own", "first", "last"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc``, its ``text`` without later copies, and the numbers of its ``removed_lines``.

    Line numbers count from 0 over all lines.  Null and empty texts, and texts
    without repeats, stay as they are.  Rows that repeat an id and a text are one
    document and get the same result.  An empty table gives none.
    """
    removed = repeated_runs(docs, min_words).groupBy("own").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"))
    lines = F.split("text", "\n", -1)
    df = packed(docs, own=_own(docs), text=docs["text"]).join(removed, "own", "left")
    none = F.array().cast("array<int>")
    worded = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(HAS_WORD))
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))
    df = df.select("doc", "text", "runs", F.when(F.col("runs").isNotNull(), lines).alias("lines"))
    df = df.select("doc", "text", "lines", F.when(F.col("runs").isNotNull(), worded).alias("worded"), gone.alias("gone"))
    df = df.select("doc", "text", "lines", settled(F.coalesce(F.sort_array(F.transform(
        "gone", lambda i: F.get("worded", i))), none)).alias("removed_lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed_lines")),
                       lambda i: F.get("lines", i))
    return df.select("doc", settled(F.when(F.size("removed_lines") > 0, F.array_join(kept, "\n"))
                                    .otherwise(F.col("text"))).alias("text"), "removed_lines")


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with their own columns and the remaining text.

    A document that loses its last word was a copy as a whole and is left out.
    """
    cleaned = drop_repeated_lines(docs, min_words)
    left = (F.size("removed_lines") == 0) | F.col("text").rlike(HAS_WORD)
    return cleaned.where(left).select(*(F.col("text").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c)
                                        for c in docs.columns))
