"""Helpers for running a query's job in a temporary warehouse."""

from datetime import UTC, date, datetime, time

from pumpledger.plans.warehouse import Warehouse
from pumpledger.session import new_shared_temp_path
from pumpledger.sources.dataset import Dataset


def create_warehouse(data: Dataset, **seed_tables: str) -> Warehouse:
    """Create a temporary warehouse, seeding the named tables from input tables without copying the data."""
    warehouse = Warehouse(data.spark, new_shared_temp_path(data.spark, "warehouse"))
    for table, source in seed_tables.items():
        getattr(warehouse, table).create(adopt=data.location(source))
    return warehouse


def at_utc(day: date, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC datetime for the given date and time of day."""
    return datetime.combine(day, time(hour, minute), UTC)
