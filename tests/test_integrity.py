"""The foreign-key split when one parent has a large share of all children."""

import pytest
from pyspark.sql import functions as F

from lendlake.operators import count_orphans, flag_orphans


@pytest.fixture
def small_partitions(spark):
    changed = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
               "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_children_of_a_hot_parent_are_dealt_over_several_tasks(spark, small_partitions):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 1000 == 1, None).otherwise(F.col("id"))
    child = spark.range(0, 60_000, 1, 12).select(key.alias("loan"), F.sha1(F.col("id").cast("string")).alias("text"))
    parent = spark.range(30_000).select(F.col("id").alias("loan"))
    flagged = flag_orphans(child, parent, "loan", unique_parent=True)
    rows = flagged.groupBy("is_orphan").count().collect()
    expected = child.where("loan is null or loan >= 30000").count()
    assert {r.is_orphan: r["count"] for r in rows} == {True: expected, False: 60_000 - expected}
    flagged.write.format("noop").mode("overwrite").save()
    flagged.collect()
    assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    counts = count_orphans(child, parent.union(parent), "loan").first()
    assert tuple(counts) == (60_000, expected, child.where("loan is null").count())
    assert tuple(count_orphans(child.limit(0), parent, "loan").first()) == (0, 0, 0)
