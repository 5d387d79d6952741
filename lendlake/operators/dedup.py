"""Deduplication operators.

Keyed dedup keeps one whole raw row per key.  Which row survives is chosen by
a total order (the smallest row by the remaining columns, nulls first), so the
survivor is the same under any partitioning and when a lost task is recomputed.
It is expressed as ``groupBy(key).agg(min(struct(rest)))``.

Rows are dealt by key before they are compared.  Ids hardly ever repeat, so
comparing them where they are read would save no transfer, but Spark would sort
all that a task reads for it: a compressed file of a few MB may hold millions of
rows.  After the deal a task has as many rows as suit it, however files are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__survivor"


def dedup_exact(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows equal in every column collapse to one (null equals null).

    With a ``key`` that few rows share, rows are dealt by it, so a join by that key
    needs no other deal.
    """
    return df.repartition(*([key] if key else df.columns)).distinct()


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], dealt: bool = False) -> DataFrame:
    """One row per key, the survivor being the smallest row by the other columns.

    Say ``dealt`` if the rows of a key are in one task already.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return (
        (df if dealt else df.repartition(*keys))
        .groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias(_ROW))
        .select(*keys, f"{_ROW}.*")
        .select(*df.columns)
    )
