"""Change-feed merges and streams: resuming gives the same result as one run."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lendlake import streaming
from lendlake.sources import read_feed


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_daily_decisions_do_not_depend_on_batching(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    feed = read_feed(spark, src, "application_updates")
    loads = sorted(r[0] for r in feed.select("load_id").distinct().collect())
    whole = tempfile.mkdtemp(dir="/tmp")
    _deliver(feed, whole)
    once = streaming.daily_decisions_stream(spark, whole, feed.schema, tempfile.mkdtemp(dir="/tmp"))
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    third = len(loads) // 3
    for part in (loads[:third], loads[third: 2 * third], loads[2 * third:]):
        _deliver(feed.where(F.col("load_id").isin(part)), landing)
        got = streaming.daily_decisions_stream(spark, landing, feed.schema, root)
    cols = ["event_day", "status", "decisions"]
    assert _rows(got, cols) == _rows(once, cols)
    assert once.where(~F.col("status").isin("APPROVED", "REJECTED")).count() == 0


def test_collected_by_load_running_total(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    feed = read_feed(spark, src, "installment_updates")
    landing = tempfile.mkdtemp(dir="/tmp")
    _deliver(feed, landing)
    rows = streaming.collected_by_load_stream(spark, landing, feed.schema, tempfile.mkdtemp(dir="/tmp")).orderBy(
        "load_id").collect()
    running = 0.0
    for r in rows:
        running += r.collected
        assert abs(r.running_collected - running) < 1e-6
    distinct = feed.dropDuplicates(["change_id"])
    assert sum(r.payments + r.reversals for r in rows) == distinct.count()
