"""Streaming consumers of the change feeds.

Each job reads a feed as a file stream (new files are new deliveries), keeps
its progress in a checkpoint folder, and maintains a result table.  Runs use
``availableNow`` triggers: a run processes whatever arrived since the last
run and stops, and a restart neither loses nor repeats changes because the
source offsets, the deduplication state and the result are all recovered from
the checkpoint.

* ``latest_status_stream``: current status per application.  Changes are
  deduplicated on ``change_id`` in Spark's state store, then aggregated with a
  max over (updated_at, change_id, status), which is independent of how rows
  are split into batches.  A batch rewrites only the stored buckets that hold
  applications it changed.
* ``collected_by_load_stream``: payments, reversals and money collected per
  load, deduplicated on ``change_id``; the running total is a cumulative sum
  over the (few) load rows when read.
* ``daily_decisions_stream``: approvals and rejections per event day, ignoring
  changes more than a delay before the largest ``updated_at`` of all earlier
  loads.  The threshold is computed per load inside each micro-batch and
  carried across batches, so the result is the same whether a batch holds one
  load or many.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.functions import to_double
from lendlake.sources import VersionedStore, read_table, write_table


def _stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file stream over ``path``: one file, a folder of deliveries, or a pattern of either."""
    if not any(ch in path for ch in "*?[{"):
        # Spark takes a plain path for a folder; as a pattern it may name a file as well.
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_status_stream(spark: SparkSession, feed_path: str, schema: StructType, root: str) -> DataFrame:
    """Current status, change count and first load per application, maintained from the feed.

    The table is empty while nothing has arrived.  A batch that is run again after a
    stop changes nothing, as the table remembers the last batch it holds.
    """
    agg = (
        _stream(spark, feed_path, schema)
        .dropDuplicates(["change_id"])
        .groupBy("application_id")
        .agg(
            F.max(F.struct("updated_at", "change_id", "status")).alias("c"),
            F.count(F.lit(1)).alias("changes"),
            F.min("load_id").alias("first_seen_load"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store = VersionedStore(batch.sparkSession, f"{root}/table")
        if batch_id <= store.facts.get("batch", -1):
            return
        # Stored first: reading the batch again would run its stateful part again.
        write_table(batch, f"{root}/changed")
        changed = read_table(batch.sparkSession, f"{root}/changed", batch.schema)
        touched = None
        rows = changed
        if "status" in store.files:
            touched = store.touched(changed, "application_id")
            held, new = store.read("status", touched), changed.select(F.col("application_id").alias("changed_id"))
            rows = held.join(new, F.col("application_id").eqNullSafe(F.col("changed_id")), "left_anti").unionByName(changed)
        store.put("status", rows, "application_id", touched)
        store.publish(batch=batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoint")
    store = VersionedStore(spark, f"{root}/table")
    current = store.read("status") if "status" in store.files else spark.createDataFrame([], agg.schema)
    return current.select(
        "application_id", F.col("c.status").alias("status"), F.col("c.updated_at").alias("updated_at"),
        "changes", "first_seen_load")


def collected_by_load_stream(spark: SparkSession, feed_path: str, schema: StructType, root: str) -> DataFrame:
    """Payments, reversals and money collected per load, with the running total."""
    paid = F.col("paid_at").isNotNull()
    agg = (
        _stream(spark, feed_path, schema)
        .dropDuplicates(["change_id"])
        .groupBy("load_id")
        .agg(
            F.count_if(paid).alias("payments"),
            F.count_if(~paid).alias("reversals"),
            F.coalesce(F.sum(F.when(paid, to_double("paid_amount"))), F.lit(0.0)).alias("collected"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{root}/table")

    _run(agg.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/_checkpoint")
    # One row per load: a cumulative sum over them is small enough for one partition.
    w = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return read_table(spark, f"{root}/table").select(
        "load_id", "payments", "reversals", "collected", F.sum("collected").over(w).alias("running_collected"))


DECISIONS = ("APPROVED", "REJECTED")


def _read_or(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        df = read_table(spark, path)
        df.schema
        return df
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def daily_decisions_stream(spark: SparkSession, feed_path: str, schema: StructType, root: str,
                           delay: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Accepted approvals and rejections per event day, late changes dropped."""
    loads_ddl = "load_id long, largest timestamp_ntz"
    seen_ddl = "change_id long, updated_at timestamp_ntz"
    counts_ddl = "event_day date, status string, decisions long"

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = f"{root}/v{batch_id - 1}"
        # One row per daily load: a load's threshold depends on earlier loads only, also if it comes in parts.
        part = batch.groupBy("load_id").agg(F.max("updated_at").alias("largest"))
        loads = _read_or(spark, f"{prev}/loads", loads_ddl).unionByName(part).groupBy("load_id").agg(
            F.max("largest").alias("largest")).orderBy("load_id").collect()
        thresholds, running = [], None
        for load, largest in loads:
            thresholds.append((load, running - delay if running is not None else None))
            running = largest if running is None else max(running, largest or running)
        th = spark.createDataFrame(thresholds, "load_id long, threshold timestamp_ntz")
        accepted = batch.join(F.broadcast(th), "load_id").where(
            F.col("threshold").isNull() | (F.col("updated_at") >= F.col("threshold")))
        seen = _read_or(spark, f"{prev}/seen", seen_ddl)
        new = accepted.dropDuplicates(["change_id"]).join(seen.select("change_id"), "change_id", "left_anti")
        new_counts = (
            new.where(F.col("status").isin(*DECISIONS))
            .groupBy(F.to_date("updated_at").alias("event_day"), "status")
            .agg(F.count(F.lit(1)).alias("decisions"))
        )
        counts = (
            _read_or(spark, f"{prev}/counts", counts_ddl).unionByName(new_counts)
            .groupBy("event_day", "status").agg(F.sum("decisions").alias("decisions"))
        )
        cur = f"{root}/v{batch_id}"
        write_table(counts, f"{cur}/counts")
        # More of the last load may come, so ids that its threshold lets in are remembered.
        horizon = thresholds[-1][1] if thresholds else None
        keep = seen.unionByName(new.select("change_id", "updated_at"))
        if horizon is not None:
            keep = keep.where(F.col("updated_at") >= F.lit(horizon.isoformat(sep=" ")).cast("timestamp_ntz"))
        write_table(keep, f"{cur}/seen")
        write_table(spark.createDataFrame(loads, loads_ddl), f"{cur}/loads")
        write_table(spark.createDataFrame([(batch_id,)], "batch_id long"), f"{root}/latest")

    stream = _stream(spark, feed_path, schema).select("change_id", "status", "updated_at", "load_id")
    _run(stream.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    latest = _read_or(spark, f"{root}/latest", "batch_id long").first()
    if latest is None:
        return spark.createDataFrame([], counts_ddl)
    return read_table(spark, f"{root}/v{latest['batch_id']}/counts")
