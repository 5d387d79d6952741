"""Stored slot maps: each run edits the last one, and whole documents are written by it."""

from pyspark.sql import functions as F

from lendlake.llm import sharding


def test_a_later_run_edits_the_stored_map(spark, tmp_path):
    folder = f"{tmp_path}/map"
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('a', cast(id % 50 as int))").alias("text"))
    first = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 6, 256, folder).collect()}
    version, before = sharding.load_map(spark, folder)
    assert len(before) == 256 and sharding.load_map(spark, folder, 1)[1] == [slot % 6 for slot in range(256)]

    again = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 6, map_folder=folder).collect()}
    assert again == first and sharding.load_map(spark, folder) == (version, before)

    grown = sharding.shard_documents(docs, 7, map_folder=folder).collect()
    later, after = sharding.load_map(spark, folder)
    assert later == version + 1 and all(r.shard == after[r.virtual_slot] for r in grown)
    moved = sum(r.shard != first[r.doc_id] for r in grown)
    assert moved < 0.25 * 4000  # a seventh would be the least
    sizes = [sum(r.size for r in grown if r.shard == shard) for shard in range(7)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_documents_are_written_whole_by_shard(spark, tmp_path):
    rows = [(i if i % 7 else None, None if i % 5 == 0 else f"text {i}", "own") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    shard_of_slot = [slot % 3 for slot in range(32)]
    sharding.write_shards(docs, shard_of_slot, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    placed = back.select("shard_doc_id_text_shard", sharding.slot_of(slots=32).alias("virtual_slot")).collect()
    assert all(shard == shard_of_slot[slot] for shard, slot in placed) and {shard for shard, _ in placed} == {0, 1, 2}
