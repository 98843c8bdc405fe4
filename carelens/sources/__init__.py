"""Inputs and outputs: declared schemas, table readers and the report store."""

from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import Tables
from carelens.sources.store import ReportStore
from carelens.sources.state import BatchedState

__all__ = ["SCHEMAS", "Tables", "ReportStore", "BatchedState"]
