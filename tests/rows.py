"""Small table stores written from rows given as dictionaries."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carelens.sources.schemas import SCHEMAS


def write_tables(folder, **tables: list[dict]) -> str:
    """A table store with the given rows; fields that a row leaves out are null, other tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(rows, f"{folder}/{name}.parquet")
    return str(folder)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def order(order_id: int, local: str, status: str = "CONFIRMED", country: str | None = "CL", **fields) -> dict:
    """An order placed at a local time three hours behind UTC."""
    placed = at(local)
    return {"order_id": order_id, "registered_at": placed, "registered_date": placed.date(),
            "registered_at_utc": placed + dt.timedelta(hours=3), "order_status": status,
            "country": {"country_code": country, "country_name_en": country}, **fields}


def rows_of(df, *columns: str) -> list[tuple]:
    """The rows in a fixed order, with times in UTC."""
    table = df.select(*columns).toArrow().to_pylist()
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r.values()) for r in table),
                  key=repr)
