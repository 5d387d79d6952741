"""CSV deliveries: a table that arrives as several files, each with a header of its own.

Files are grouped by their header line and every group is read by its own column
order, so columns are matched by name however the files order them.  A record
with more or fewer fields than its header is set apart with its full text, never
cut or padded into a row.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lendlake.sources.tasks import bound_tasks

_RECORD = "__record"


class Delivery(NamedTuple):
    """Well-formed rows, and malformed records as (file_name, record, reason)."""

    rows: DataFrame
    malformed: DataFrame


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path`` by their header: one light pass over the lines, one line kept per file."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    numbered = lines.where("block = 0").withColumn("line", F.monotonically_increasing_id())
    first = numbered.groupBy("file").agg(F.min_by("value", "line").alias("line"))
    files = defaultdict(list)
    for row in sorted(first.collect()):
        files[tuple(next(csv.reader([row.line.lstrip("\ufeff")]), [""]))].append(unquote(row.file))
    return files


@F.pandas_udf(IntegerType())
def _fields(records: pd.Series) -> pd.Series:
    return records.map(lambda record: len(next(csv.reader(io.StringIO(record, newline="")), [])))


def read_csv_delivery(spark: SparkSession, path: str, expected: Sequence[str], multiline: bool = False) -> Delivery:
    """All CSV files below ``path`` as one table of text columns; an empty field is null.

    Raises ValueError if a file's header lacks an expected column or names one twice.
    Further columns are kept, and are null for files without them.  ``multiline`` is for
    quoted values that hold line breaks; such a file can't be split, so one task reads it.
    """
    bound_tasks(spark)
    groups = file_headers(spark, path)
    for header, files in groups.items():
        if missing := [c for c in expected if c not in header]:
            raise ValueError(f"{files[0]} lacks columns {missing}; its header is {list(header)}")
        if len(set(header)) < len(header):
            raise ValueError(f"{files[0]} names a column twice: {list(header)}")
    options = {"header": True, "escape": '"', "multiLine": multiline, "columnNameOfCorruptRecord": _RECORD, "columnPruning": False,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    rows, malformed = [], []
    for header, files in groups.items():
        schema = ", ".join(f"{quoted(c)} string" for c in (*header, _RECORD))
        # Spark refuses to read the malformed records alone, so an always true condition asks for a column.
        any_row = F.coalesce(F.length(F.col(quoted(header[0]))) >= 0, F.lit(True))
        read = spark.read.options(**options).schema(schema).csv(files).where(any_row)
        names = [*expected, *(c for c in header if c not in expected)]
        rows.append(read.where(F.col(_RECORD).isNull()).select(*[F.nullif(F.col(quoted(c)), F.lit("")).alias(c) for c in names]))
        reason = F.concat(_fields(_RECORD).cast("string"), F.lit(f" fields instead of {len(header)}"))
        malformed.append(read.where(F.col(_RECORD).isNotNull()).select(
            F.col("_metadata.file_path").alias("file_name"), F.col(_RECORD).alias("record"), reason.alias("reason")))
    if not groups:
        empty = lambda names: spark.createDataFrame([], ", ".join(f"{quoted(c)} string" for c in names))
        return Delivery(empty(expected), empty(["file_name", "record", "reason"]))
    return Delivery(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), reduce(DataFrame.unionByName, malformed))
