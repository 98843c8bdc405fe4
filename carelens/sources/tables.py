"""Readers for the raw input tables.

A table store is a folder holding one Parquet file, or one folder of Parquet
files, per table, named ``<table>.parquet``.  Every read uses the declared
schema, so the scan reads only the columns a job selects and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import SCHEMAS


class Tables:
    """Batch and streaming access to the raw inputs under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream of appended files.

        The glob matches the table whether it is one file or a folder of files;
        new files dropped into the folder arrive as new micro-batches.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option("basePath", self.base_dir)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(f"{self.base_dir}/{name}.parque[t]")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
