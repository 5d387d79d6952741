"""Raw extract readers.

Extracts arrive either as Parquet with text columns or as CSV files with a
header.  Either way every column is read as text by its header name, nothing is
trimmed, case-folded or deduplicated, and an empty CSV field reads as null.
Each extract is checked for the columns the lending layer expects.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.deliveries import read_csv_delivery
from lendlake.sources.tasks import bound_tasks, fit_shuffles

# Expected header of each raw extract, in delivery order.
RAW_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "created_at", "birth_date", "province", "segment"],
    "loan_applications": [
        "application_id", "customer_id", "applied_at", "product", "channel",
        "requested_amount", "term_months", "credit_score", "status",
    ],
    "disbursements": [
        "disbursement_id", "application_id", "disbursed_at", "disbursed_amount",
        "annual_interest_rate", "term_months",
    ],
    "installments": [
        "installment_id", "disbursement_id", "installment_number", "due_date",
        "due_amount", "paid_at", "paid_amount",
    ],
}

# Typed columns of the two change feeds.
FEED_COLUMNS: dict[str, list[str]] = {
    "application_updates": ["change_id", "application_id", "status", "updated_at", "load_id"],
    "installment_updates": [
        "change_id", "installment_id", "disbursement_id", "paid_at", "paid_amount",
        "updated_at", "load_id",
    ],
}


def check_columns(df: DataFrame, name: str, expected: Iterable[str]) -> DataFrame:
    """Raise when ``df`` lacks an expected column; return it unchanged otherwise."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"extract {name!r} lacks columns {missing}; it has {df.columns}")
    return df


def _path(source_dir: str, name: str, fmt: str) -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    candidate = os.path.join(source_dir, name + suffix)
    return candidate


def read_extract(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                 multiline: bool = False) -> DataFrame:
    """Read one raw extract with every column as text, defects intact.

    CSV extracts may be a folder of files with headers of their own; see
    :mod:`lendlake.sources.deliveries`, which also has the records left out here as malformed.
    """
    path = _path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv_delivery(spark, path, RAW_COLUMNS.get(name, []), multiline).rows
    bound_tasks(spark)
    df = fit_shuffles(spark.read.parquet(path))
    df = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return check_columns(df, name, RAW_COLUMNS.get(name, []))


def read_extracts(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None,
                  fmt: str = "parquet", multiline: bool = False) -> dict[str, DataFrame]:
    """Read several raw extracts (default: the four lending tables) by name."""
    names = list(names) if names is not None else list(RAW_COLUMNS)
    return {n: read_extract(spark, source_dir, n, fmt, multiline) for n in names}


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a change feed as delivered (typed ids, load and change timestamps)."""
    bound_tasks(spark)
    df = fit_shuffles(spark.read.parquet(os.path.join(source_dir, name + ".parquet")))
    return check_columns(df, name, FEED_COLUMNS[name])


def snapshot_version(spark: SparkSession, source_dir: str, names: Iterable[str]) -> str:
    """A text that changes when the files of these Parquet extracts are replaced."""
    parts = []
    for name in names:
        files = spark.read.parquet(_path(source_dir, name, "parquet")).select("_metadata.file_modification_time")
        row = files.agg(F.max("file_modification_time").cast("double").alias("time"), F.count("*").alias("rows")).first()
        parts.append(f"{name}:{row['time']}:{row['rows']}")
    return ",".join(parts)
