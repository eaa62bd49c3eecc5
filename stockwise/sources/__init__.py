"""Readers and writers: raw Parquet tables, clean tables, CSV exports."""

from stockwise.sources.raw import RAW_TABLES, read_raw
from stockwise.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_raw"]
