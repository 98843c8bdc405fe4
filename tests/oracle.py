"""Compare a Spark result with a DuckDB statement over the same Parquet inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from carelens.sources.schemas import SCHEMAS


def duckdb_result(sql: str, base_dir: str):
    """The statement's result as an Arrow table, inputs registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return value


def rows_of(table) -> Counter:
    """Multiset of normalised rows of an Arrow table."""
    if hasattr(table, "read_all"):
        table = table.read_all()
    columns = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return Counter(tuple(_norm(col[i]) for col in columns) for i in range(table.num_rows))


def spark_rows(df) -> tuple[list[str], Counter]:
    table = df.toArrow()
    return list(table.column_names), rows_of(table)


def assert_same_rows(spark_df, sql: str, base_dir: str) -> int:
    """Both engines return the same multiset of rows, column names in order."""
    columns, got = spark_rows(spark_df)
    expected_table = duckdb_result(sql, base_dir)
    if hasattr(expected_table, "read_all"):
        expected_table = expected_table.read_all()
    assert list(expected_table.column_names) == columns, (list(expected_table.column_names), columns)
    expected = rows_of(expected_table)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(got.values())
