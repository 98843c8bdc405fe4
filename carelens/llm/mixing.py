"""Mixing sources to target weights.

Every source gets a share of the corpus in proportion to its weight.  A source
smaller than its share is repeated, up to ``max_repeat`` times its own size;
what it cannot take is shared among the others by weight.  The ratio of target
to size is the source's repetition rate: each document is taken floor(rate)
times, and once more with a probability equal to the rate's fraction.  That
draw is a hash of the document and a seed, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.text import packed, word_count
from carelens.session import checkpoint_dir

# A table of sources up to this size is sent to every executor for the join.
BROADCAST_BYTES = 8 << 20


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Weigh sources in code point order, null last, by repeating ``weights``.

    The window sees one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(table, place % len(weights)))


def capped_targets(sources: DataFrame, max_repeat: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``.

    Targets are min(max_repeat * size, level * weight), with the level at which
    they add up to the sum of all sizes.  The level rises while sources reach
    their cap; each step is one aggregation that returns three numbers.
    """
    if max_repeat < 1:
        raise ValueError("max_repeat must be at least 1, or the shares cannot be met")
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weight if weight else 0.0
    cap, full = F.col("source_size") * F.lit(float(max_repeat)), -1
    while True:
        capped = F.col("weight") * F.lit(level) >= cap
        now, taken, free = sources.agg(F.count_if(capped), F.sum(F.when(capped, cap)),
                                       F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not free:
            break
        full, level = now, (total - (taken or 0.0)) / free
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3, seed: int = 0,
                size: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs the columns ``doc_id``, ``text`` and ``source``; all columns
    come back in the struct ``doc``, with ``size`` (words, or the given column),
    ``source_size``, ``target``, ``rate`` and ``copies`` beside it.  A null
    source is a source of its own.  Rows that repeat an id and a text share one
    draw.  Documents without words have size 0 and follow their source's rate;
    a source without words has target and rate 0.  An empty table gives none.

    The only shuffle is the sum of sizes per source, which combines on the map
    side; a source with a third of all rows costs no more than any other.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = packed(docs, size=word_count(docs["text"]) if size is None else size, key=docs["source"])
    sources = cyclic_weights(sized.groupBy(F.col("key").alias("source"))
                             .agg(F.sum("size").alias("source_size")), weights).checkpoint()
    targets = capped_targets(sources, max_repeat)
    width = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    targets = F.broadcast(targets) if width <= BROADCAST_BYTES else targets
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) / F.lit(float(1 << 53))
    return (sized.join(targets, sized["key"].eqNullSafe(targets["source"]))
            .select("doc", "size", "source_size", "target", rate.alias("rate"))
            .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long"))))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``mixing_plan`` takes it."""
    plan = mixing_plan(docs, **options).where(F.col("copies") > 0)
    return plan.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
