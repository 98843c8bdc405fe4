"""Running a streaming job to completion and publishing its micro-batches."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from carelens.session import checkpoint_dir
from carelens.sources import ReportStore

STATE_LAYOUT_VERSION = "v3"


@dataclass(frozen=True)
class StreamHome:
    """Where one streaming job over one input store keeps its checkpoint and results."""

    checkpoint: str
    store: ReportStore

    @classmethod
    def for_job(cls, spark: SparkSession, base_dir: str, job: str) -> "StreamHome":
        key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{checkpoint_dir(spark)}/carelens/streams-{STATE_LAYOUT_VERSION}/{key}/{job}"
        return cls(checkpoint=f"{root}/checkpoint", store=ReportStore(spark, f"{root}/tables"))


def batch_tag(batch_id: int) -> str:
    return f"batch:{batch_id}"


def once_per_batch(store: ReportStore, table: str, apply: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function that applies each batch id at most once.

    After a failure Spark replays the last uncommitted micro-batch with the
    same id; if its publish already committed, the replay is skipped.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        written = store.latest(table)
        if written is not None and written.tag == batch_tag(batch_id):
            return
        # The batch is read more than once; keep it so the stateful part of
        # the micro-batch is not evaluated twice.
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def run_until_drained(writer) -> None:
    """Start the query with an available-now trigger and wait until it ends."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
