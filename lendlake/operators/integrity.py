"""Foreign-key operators: keep children with a parent, or split off orphans.

A null key never matches, so a null foreign key is always an orphan.  Semi and
anti joins never multiply child rows however many parent rows share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parent_keys(parent: DataFrame, key: str, parent_key: str | None) -> DataFrame:
    pk = parent_key or key
    return parent.select(F.col(pk).alias(key))


def keep_with_parent(child: DataFrame, parent: DataFrame, key: str,
                     parent_key: str | None = None) -> DataFrame:
    """Children whose key equals some parent key (exact match)."""
    return child.join(_parent_keys(parent, key, parent_key), key, "left_semi").select(*child.columns)


def orphans_of(child: DataFrame, parent: DataFrame, key: str,
               parent_key: str | None = None) -> DataFrame:
    """Children whose key is null or matches no parent key."""
    return child.join(_parent_keys(parent, key, parent_key), key, "left_anti").select(*child.columns)


def flag_orphans(child: DataFrame, parent: DataFrame, key: str, flag: str = "is_orphan",
                 parent_key: str | None = None, unique_parent: bool = False) -> DataFrame:
    """Child rows with a boolean ``flag`` that is true for orphans, never null.

    One left join against the parent keys tells both halves apart in a single
    pass, so a writer can store clean rows and quarantine together.  Say
    ``unique_parent`` if no parent key repeats: without a step that makes them
    distinct, Spark can deal the children of one hot key over several tasks.
    """
    keys = _parent_keys(parent, key, parent_key)
    keys = (keys if unique_parent else keys.distinct()).withColumn("__has_parent", F.lit(True))
    return (
        child.join(keys, key, "left")
        .withColumn(flag, F.col("__has_parent").isNull())
        .select(*child.columns, flag)
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows, orphans among them, and rows with a null key, in one row.

    Children are counted per key first, so a hot key reaches the join as one row.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return flag_orphans(per_key, parent, key).agg(
        total("__n").alias("child_rows"),
        total(F.when(F.col("is_orphan"), F.col("__n"))).alias("orphan_rows"),
        total(F.when(F.col(key).isNull(), F.col("__n"))).alias("null_keys"),
    )
