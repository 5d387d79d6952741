from lendlake.sources import read_extract
from lendlake.sources.tasks import TASK_SETTINGS, TASKS_PER_READ


def test_reading_an_extract_bounds_tasks_but_keeps_settings_of_the_session(spark, tmp_path):
    fresh = spark.newSession()
    kept, *others = TASK_SETTINGS
    fresh.conf.set(kept, "5m")
    columns = "customer_id string, created_at string, birth_date string, province string, segment string"
    fresh.range(20_000).selectExpr("concat('C', id) as customer_id", *[f"uuid() as {c.split()[0]}" for c in columns.split(", ")[1:]]).write.parquet(f"{tmp_path}/customers.parquet")
    rows = read_extract(fresh, str(tmp_path), "customers")
    assert fresh.conf.get(kept) == "5m"
    assert {name: fresh.conf.get(name) for name in others} == {name: TASK_SETTINGS[name] for name in others}
    assert rows.count() == 20_000


def test_larger_tables_get_more_shuffle_partitions_not_larger_ones(spark, tmp_path):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    rows = spark.range(0, 40, 1, 40).selectExpr("cast(id as string) as customer_id", *[f"'x' as {c}" for c in ("created_at", "birth_date", "province", "segment")])
    rows.write.parquet(f"{tmp_path}/customers.parquet")
    fresh, own = spark.newSession(), spark.newSession()
    for session in (fresh, own):
        session.conf.set("spark.sql.files.openCostInBytes", "16m")  # each small file counts as 16 MB
    own.conf.set(name, "7")
    reads = read_extract(fresh, str(tmp_path), "customers").rdd.getNumPartitions()
    assert reads == 40 and fresh.conf.get(name) == str(reads * TASKS_PER_READ)
    read_extract(own, str(tmp_path), "customers")
    assert own.conf.get(name) == "7"
