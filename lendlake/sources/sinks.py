"""Table and file sinks.

Tables are written as Parquet with overwrite semantics, so a rerun replaces the
previous output instead of appending to it, and a retried task rewrites the
same files.  Metric files are tiny (one row per segment) and are written as one
sorted CSV file with a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Options that keep texts in CSV files as they are, white space, quotes and backslashes included.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`.

    A partitioned table without rows has no files to tell its columns, so give
    its schema where that may happen.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_sorted_csv(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Overwrite ``path`` with a single header CSV file sorted by ``sort_by``.

    Only for small result tables: all rows go to one task to make one file.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*sort_by)
        .write.mode("overwrite")
        .options(**CSV_TEXT)
        .csv(path)
    )
