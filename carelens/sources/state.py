"""Keyed state that grows by batches.

A batch touches keys all over the table, so rewriting what it touches would
rewrite nearly everything.  Each batch is stored as a part of its own instead,
and readers combine the parts.  Once there are ``max_parts`` older parts, they are
combined into one, so the whole state is written only once in that many batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.store import ReportStore

PART = "part"


class BatchedState:
    """A table with one row per key, to which batches of rows are added.

    ``combine`` makes one row per key out of any rows and must not depend on how
    they are split into batches.
    """

    def __init__(self, store: ReportStore, table: str, combine: Callable[[DataFrame], DataFrame], max_parts: int = 8):
        self.store, self.table, self.combine, self.max_parts = store, table, combine, max_parts

    def add(self, rows: DataFrame, number: int | None = None) -> None:
        """Store a batch under its ``number``, by default the next one.

        The same number again replaces the batch, so a batch that is repeated after a
        failure counts once.  Numbers ascend, and only the last one may be repeated.
        """
        current = self.store.latest(self.table)
        parts = {int(v) for v in self.store.partition_values(current)} if current else set()
        number = max(parts, default=-1) + 1 if number is None else number
        added = self.combine(rows).withColumn(PART, F.lit(number).cast("long"))
        older = parts - {number}
        if current is None:
            self.store.publish(self.table, added, partition_col=PART)
        elif len(older) < self.max_parts:
            self.store.replace_partitions(self.table, added, [number])
        else:
            before = self.combine(self.store.read_run(current).where(F.col(PART) != number).drop(PART))
            both = before.withColumn(PART, F.lit(max(older)).cast("long")).unionByName(added)
            self.store.publish(self.table, both, partition_col=PART)

    def exists(self) -> bool:
        return self.store.exists(self.table)

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self.combine(self.store.read(self.table).drop(PART))
