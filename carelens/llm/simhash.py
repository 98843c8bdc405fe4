"""SimHash near-duplicates, linked by a self-join of binary tries.

A document's fingerprint has one bit per bit position of its shingles' hashes:
the majority vote.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

The join works on distinct fingerprints, so exact copies cost one row.  Two
fingerprints within ``max_bits`` of each other agree in at least one block when
the 64 bits are cut into ``max_bits + 1`` blocks, and in several blocks when cut
finer.  For every choice of such blocks, fingerprints that agree in them meet
in one task and are the leaves of one binary trie.  The task walks pairs of trie
nodes from the root, adds up the bits in which their paths differ, and drops a
pair once that sum exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.hot_keys import join_counted
from carelens.llm.text import packed
from carelens.operators.components import connected_components
from carelens.session import checkpoint_dir

BITS = 64
SEED = 42
# Mean number of fingerprints that a trie should hold, and that a task reads.
TRIE_LEAVES, TASK_LEAVES = 32, 500_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                         np.uint64, len(starts))
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):  # bounds the unpacked bits of a very long text
        votes += np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc`` and its ``fingerprint``; a text without words has fingerprint 0."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return packed(docs, fingerprint=simhash(docs["text"]))


def _gathered(value: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The bits of the given blocks (offset, width), side by side."""
    out = np.zeros(len(value), np.uint64)
    for offset, width in blocks:
        out = (out << np.uint64(width)) | ((value >> np.uint64(offset)) & np.uint64((1 << width) - 1))
    return out


def trie_links(keys: np.ndarray, values: np.ndarray, max_bits: int, step: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Links between leaves of many tries: pairs of positions that connect what is linked.

    ``keys`` names each value's trie.  A node is a range of the values sorted by
    trie and bits.  Pairs of ranges are split bit by bit; the frontier is worked
    off in pieces of ``step`` pairs, deepest first, which bounds its memory.
    The budget rises from one bit to ``max_bits``: values that a smaller budget
    has connected already need not be compared again, so a dense cluster is not
    expanded into all of its pairs.
    """
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    n = len(values)
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if n else np.zeros(0, np.int64)
    roots = np.stack([cuts, np.append(cuts[1:], n)]) if n else np.zeros((2, 0), np.int64)
    ones = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1), out=ones[bit, 1:])
    group, links = np.arange(n), []
    for budget in range(1, max_bits + 1):
        changes = np.concatenate(([0], np.cumsum(group[1:] != group[:-1]), [0])) if n else np.zeros(1, np.int64)
        found = []
        stack = [(0, np.concatenate([roots, roots, np.zeros((1, roots.shape[1]), np.int64)]))]
        while stack:
            depth, pairs = stack.pop()
            if pairs.shape[1] > step:
                stack.append((depth, pairs[:, step:]))
                pairs = pairs[:, :step]
            a0, a1, b0, b1, apart = pairs
            done = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (group[a0] == group[b0])
            pairs = pairs[:, ~done]
            a0, a1, b0, b1, apart = pairs
            leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
            x, y = a0[leaf], b0[leaf]
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            found.append(np.stack([x[near], y[near]]))
            a0, a1, b0, b1, apart = pairs[:, ~leaf]
            if not len(a0):
                continue
            am, bm = a1 - (ones[depth, a1] - ones[depth, a0]), b1 - (ones[depth, b1] - ones[depth, b0])
            same = (a0 == b0) & (a1 == b1)
            below = np.concatenate([
                np.stack([a0, am, b0, bm, apart]), np.stack([am, a1, bm, b1, apart]),
                np.stack([a0, am, bm, b1, apart + 1]), np.stack([am, a1, b0, bm, apart + 1])[:, ~same]], axis=1)
            below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
            if below.shape[1]:
                stack.append((depth + 1, below))
        pairs = np.concatenate(found, axis=1)
        links.append(pairs)
        group = _merged(group, pairs)
    pairs = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    pairs = pairs[:, pairs[0] != pairs[1]]
    # One link to the group's first value each says the same as all pairs.
    apart = np.flatnonzero(group != np.arange(n)) if pairs.shape[1] else np.zeros(0, np.int64)
    return order[apart], order[group[apart]]


def _merged(group: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Groups after joining the given pairs; a group is named by its first member."""
    while True:
        a, b = group[pairs[0]], group[pairs[1]]
        differ = a != b
        if not differ.any():
            return group
        low, high = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
        new = np.arange(len(group))
        np.minimum.at(new, high, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        group = new[group]


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``.  The number of blocks follows
    the number of fingerprints, so that the tries keep their size as data grows.
    """
    spark = distinct.sparkSession
    n = distinct.count()
    blocks = max_bits + 1
    while blocks < 3 * max_bits + 1 and n >> (BITS * (blocks - max_bits) // blocks) > TRIE_LEAVES:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(low, high - low) for low, high in zip(edges, edges[1:])]
    choices = list(combinations(parts, blocks - max_bits))
    bits = [sum(((1 << width) - 1) << low for low, width in choice) for choice in choices]
    signed = [b - (1 << BITS) if b >> (BITS - 1) else b for b in bits]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"choice": [], "fingerprint": []})])
        for choice, part in rows.groupby("choice"):
            values = part["fingerprint"].to_numpy(np.int64).view(np.uint64)
            chosen = choices[int(choice)]
            rest = [p for p in parts if p not in chosen]
            width = sum(w for _, w in rest)
            a, b = trie_links(_gathered(values, list(chosen)), _gathered(values, rest) << np.uint64(BITS - width), max_bits)
            yield pd.DataFrame({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n * len(choices) // TASK_LEAVES)
    table = F.array(*(F.struct(F.lit(i).alias("choice"), F.lit(b).cast("long").alias("bits"))
                      for i, b in enumerate(signed)))
    return (distinct.select("fingerprint", F.inline(table))
            .select("choice", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint")
            .repartition(tasks, "choice", "key").select("choice", "fingerprint")
            .mapInPandas(links, "a long, b long"))


def grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``doc_id, fingerprint, ...`` with their group's ``label`` and ``component_id``.

    Fingerprints that can be reached over links of at most ``max_bits`` bits form
    a group; ``component_id`` is its smallest ``doc_id``.
    """
    distinct = marked.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    links = linked_fingerprints(distinct, max_bits).distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(nodes, links)
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.col("copies").alias("n"), F.coalesce("label", "fingerprint").alias("label")).checkpoint()
    smallest = member.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    named = join_counted(member, smallest, ["label"]).select(
        "fingerprint", "label", "component_id", F.col("n").alias("copies")).checkpoint()
    return join_counted(marked, named, ["fingerprint"])


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints that differ in at most ``max_bits`` bits.  Texts without
    words share fingerprint 0 and are linked like any others.  Null ids take
    part but name a group only if it has no other id.  Repeated rows come back
    as often as they come in; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).select("doc.doc_id", "fingerprint").checkpoint()
    return grouped(marked, max_bits).select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id.

    Rows with a null id take a hash of their text as id here, so they are kept
    or dropped by the same rule.  Texts of one id are documents of their own; in
    one group the smallest hash of the text decides.  Of repeated rows one stays.
    """
    checkpoint_dir(docs.sparkSession)
    digest = F.xxhash64(docs["text"])
    named = packed(docs, doc_id=F.coalesce(docs["doc_id"], digest), digest=digest, text=docs["text"])
    marked = fingerprints(named, shingle).select("doc.doc_id", "doc.digest", "fingerprint").checkpoint()
    kept = grouped(marked, max_bits).groupBy("label").agg(F.min(F.struct("doc_id", "digest")).alias("kept"))
    own = ["doc_id", "digest"]
    return named.select("doc", *own).join(kept.select("kept.*"), own).dropDuplicates(own).select("doc.*")
