"""Reading tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.workspace import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of this run alone, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/lendlake-llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet and read back, which cuts its lineage and survives lost executors."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def values(column: pa.Array, rows: int = 512) -> Iterator[object]:
    """The Python values of a column, a few rows at a time, so that long texts are not all held twice."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()
