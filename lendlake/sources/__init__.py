"""Readers for the raw extracts and writers for tables and metric files."""

from lendlake.sources.deliveries import Delivery, read_csv_delivery
from lendlake.sources.extracts import (
    RAW_COLUMNS,
    check_columns,
    read_extract,
    read_extracts,
    read_feed,
    snapshot_version,
)
from lendlake.sources.sinks import read_table, write_sorted_csv, write_table
from lendlake.sources.workspace import job_dir, shared_dir

__all__ = [
    "Delivery",
    "RAW_COLUMNS",
    "check_columns",
    "job_dir",
    "read_csv_delivery",
    "read_extract",
    "read_extracts",
    "read_feed",
    "read_table",
    "shared_dir",
    "snapshot_version",
    "write_sorted_csv",
    "write_table",
]
