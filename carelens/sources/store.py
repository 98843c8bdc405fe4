"""Report tables: Spark's partitioned Parquet folders, replaced as a whole or by partition.

A rebuild writes a new folder and then puts a small record into it.  Readers take
the newest folder that has a record, so a job that fails half-way leaves the
previous table readable.  Single partitions are replaced in place by Spark's
dynamic partition overwrite.

Layout under ``root``::

    <table>/<version>/<partition column>=<value>/part-*.parquet
    <table>/<version>/_about.json

Versions start with the clock in nanoseconds, so their text order is the order
in which they were written.  ``expire`` frees the replaced ones.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.session import checkpoint_dir

RECORD = "_about.json"
# Folders that this process has written; only these may be deleted.
_written: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One written state of a table."""

    path: str
    schema_json: str
    partition_col: str | None
    tag: str | None

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))


class ReportStore:
    """Replaceable Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._java = spark.sparkContext._jvm
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_inputs(cls, spark: SparkSession, base_dir: str, namespace: str = "reports") -> "ReportStore":
        """The store for tables derived from the inputs under ``base_dir``.

        It lives in the cluster's shared checkpoint folder, in a sub-folder
        keyed by the input location, so reports built from different input
        stores never mix.
        """
        key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{checkpoint_dir(spark)}/carelens/{namespace}/{key}")

    def _path(self, path: str):
        return self._java.org.apache.hadoop.fs.Path(path)

    def _names(self, path: str) -> list[str]:
        """Names of the entries of a folder, sorted; none if there is no such folder."""
        folder = self._path(path)
        return sorted(f.getPath().getName() for f in self._files.listStatus(folder)) if self._files.exists(folder) else []

    # -- versions --------------------------------------------------------
    def versions(self, table: str) -> list[Version]:
        """Complete versions of ``table`` that are still stored, oldest first."""
        found = []
        for name in self._names(f"{self.root}/{table}"):
            record = self._path(f"{self.root}/{table}/{name}/{RECORD}")
            if self._files.exists(record):
                stream = self._files.open(record)
                about = json.loads(self._java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()
                found.append(Version(f"{self.root}/{table}/{name}", **about))
        return found

    def latest(self, table: str) -> Version | None:
        return next(reversed(self.versions(table)), None)

    def exists(self, table: str) -> bool:
        return self.latest(table) is not None

    def partition_values(self, version: Version) -> set[str]:
        """The partition values that a version has folders for, as text."""
        return {name.partition("=")[2] for name in self._names(version.path) if "=" in name}

    # -- write -----------------------------------------------------------
    def _write(self, df: DataFrame, path: str, partition_col: str | None, sort_cols: Sequence[str], **options: str) -> None:
        """Write rows gathered by partition value and sorted by the cluster columns within each task.

        Adaptive execution sizes the tasks: small days share one, and a day beyond
        the advisory partition size is written by several.  Readers that filter on
        the cluster columns skip row groups by their statistics.
        """
        layout = ([partition_col] if partition_col else []) + list(sort_cols)
        if layout:
            df = (df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")).sortWithinPartitions(*layout)
        writer = df.write.mode("overwrite" if options else "errorifexists").options(**options)
        (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)

    def publish(self, table: str, df: DataFrame, partition_col: str | None = None,
                sort_cols: Sequence[str] = (), tag: str | None = None) -> Version:
        """Replace ``table`` by ``df``: dates that it doesn't have are gone."""
        version = Version(f"{self.root}/{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}", df.schema.json(), partition_col, tag)
        _written.add(version.path)
        self._write(df, version.path, partition_col, sort_cols)
        about = {"schema_json": version.schema_json, "partition_col": partition_col, "tag": tag}
        # A reader never sees half a record, as it gets its name only when it is complete.
        part = self._path(f"{version.path}/{RECORD}.part")
        stream = self._files.create(part)
        stream.write(bytearray(json.dumps(about).encode()))
        stream.close()
        self._files.rename(part, self._path(f"{version.path}/{RECORD}"))
        return version

    def replace_partitions(self, table: str, df: DataFrame, values: Iterable[str], sort_cols: Sequence[str] = ()) -> Version:
        """Replace the partitions ``values`` of a table by the rows of ``df``, which has no others.

        All other partitions stay as they are.  A partition that has no rows any
        more can't be overwritten, so in that case the table is published anew.
        After a failure some partitions may be new and others old; the same call
        again completes them.
        """
        current = self.latest(table)
        if current is None:
            raise FileNotFoundError(f"table {table!r} has not been published under {self.root}")
        checkpoint_dir(self.spark)
        col, values = current.partition_col, set(map(str, values))
        rows = df.select(*current.schema.names).checkpoint()
        filled = {r[0] for r in rows.select(F.col(col).cast("string")).distinct().collect()}
        if (values & self.partition_values(current)) - filled:
            others = self.read_run(current).where(F.col(col).isNull() | ~F.col(col).cast("string").isin(*values))
            return self.publish(table, others.unionByName(rows), col, sort_cols, current.tag)
        self._write(rows, current.path, col, sort_cols, partitionOverwriteMode="dynamic")
        return current

    # -- read ------------------------------------------------------------
    def read_run(self, version: Version) -> DataFrame:
        """The rows of one version, columns in their published order."""
        return self.spark.read.schema(version.schema).parquet(version.path).select(*version.schema.names)

    def read(self, table: str) -> DataFrame:
        """The current content of ``table``, columns in their published order."""
        current = self.latest(table)
        if current is None:
            raise FileNotFoundError(f"table {table!r} has not been published under {self.root}")
        return self.read_run(current)

    # -- free ------------------------------------------------------------
    def expire(self, table: str) -> list[str]:
        """Delete replaced versions of ``table`` that this process wrote; returns the others' folders.

        Versions of earlier processes are left for an operator to remove.  So is a
        version that is newer than the current one, which another job may be writing.
        """
        current, left = self.latest(table), []
        for name in self._names(f"{self.root}/{table}"):
            path = f"{self.root}/{table}/{name}"
            if current is None or path >= current.path:
                continue
            if path in _written:
                self._files.delete(self._path(path), True)
                _written.discard(path)
            else:
                left.append(path)
        return left

    def stored_rows(self, table: str) -> int:
        """Rows in all data files that are stored for ``table``, current or not."""
        return sum(self.read_run(v).count() for v in self.versions(table))
