"""Changes between two full extracts whose rows carry no update time.

The rows of the last extract are stored in buckets by id.  A new extract is
compared with them by 128 bits a row, and only buckets with changed ids are
written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import row_fingerprint
from lendlake.sources import RAW_COLUMNS, VersionedStore


def changed_ids(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Ids (id, change) whose sets of distinct rows differ: inserted, deleted or changed."""
    columns = sorted(earlier.columns)
    side = lambda df, name: df.select(F.col(key).alias("id"), *row_fingerprint(columns), F.lit(name == "earlier").alias("earlier"), F.lit(name == "later").alias("later"))
    # Dealt by id, the rows serve both groupings without another transfer.
    rows = side(earlier, "earlier").unionByName(side(later, "later")).repartition("id").groupBy("id", "fingerprint_1", "fingerprint_2")
    rows = rows.agg(F.bool_or("earlier").alias("earlier"), F.bool_or("later").alias("later"))
    ids = rows.groupBy("id").agg(F.bool_or("earlier").alias("earlier"), F.bool_or("later").alias("later"), F.bool_and(F.col("earlier") & F.col("later")).alias("same"))
    return ids.where("not same").select("id", F.when(~F.col("earlier"), "inserted").when(~F.col("later"), "deleted").otherwise("changed").alias("change"))


def store_extract(store: VersionedStore, tables: dict[str, DataFrame]) -> None:
    """Store a first full extract."""
    for name, df in tables.items():
        store.put(name, df.select(*RAW_COLUMNS[name]), RAW_COLUMNS[name][0])
    store.publish()


def capture_changes(store: VersionedStore, later: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored tables to the state of the ``later`` extract; returns the changes (table_name, id, change).

    The same extract again finds nothing and writes nothing to the tables.
    """
    parts = []
    for name, df in later.items():
        key, df = RAW_COLUMNS[name][0], df.select(*RAW_COLUMNS[name])
        store.put("found", changed_ids(store.read(name), df, key), "id")
        found = store.read("found")
        parts.append(found.select(F.lit(name).alias("table_name"), "id", "change"))
        if touched := store.touched(found, "id"):
            own = F.col("id").eqNullSafe(F.col(key))
            kept = store.read(name, touched).join(found, own, "left_anti")
            store.put(name, kept.unionByName(df.join(found, own, "left_semi")), key, touched)
    store.files.pop("found", None)
    store.publish()
    return reduce(DataFrame.unionByName, parts)
