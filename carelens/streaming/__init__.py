"""Structured Streaming jobs: incremental counters and per-order state.

Each job reads an input table as a stream of appended files, keeps its
progress and operator state in a checkpoint under the cluster's shared
checkpoint folder, and publishes its result to the report store.  A restart
resumes from the checkpoint; a micro-batch that is replayed after a failure is
recognised by its batch id and not applied twice.

The de-duplication state (response, session and command ids already seen)
keeps every id, so counts stay exact however late a redelivery arrives; at
scale run these jobs with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
the executors' local disks and in the checkpoint.
"""

from carelens.streaming.jobs import (
    csat_stream_daily,
    failure_stream_counts,
    notification_stream_latest,
    session_stream_hourly,
)

__all__ = ["csat_stream_daily", "failure_stream_counts", "notification_stream_latest", "session_stream_hourly"]
