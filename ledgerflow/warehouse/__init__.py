"""The Parquet tables that the jobs write, and the views over them."""

from ledgerflow.warehouse.catalog import Warehouse
from ledgerflow.warehouse.table import Table

__all__ = ["Table", "Warehouse"]
