"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots for good.  A small map
says which shard holds a slot; rebalancing edits that map and stores it under a
new version, so records move only with their slot and never hash anew.

The map has ``slots`` entries whatever the table's size, so it is planned on the
driver; records are only ever touched by DataFrame expressions.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.storage import new_folder, stored

SLOTS = 4096


def slot_of(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """The virtual slot of a record; records without a key spread by their text."""
    hashed = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def rebalance(shard_of_slot: list[int], slot_bytes: list[int], shards: int) -> list[int]:
    """An edited slot-to-shard map whose shards hold near equal bytes.

    Shards above the mean give up the slots that fit their excess; those go,
    largest first, to the lightest shard.  Then single slots move from the
    heaviest shard to the lightest while that narrows the gap.
    """
    held: list[set[int]] = [set() for _ in range(shards)]
    spare = []
    for slot, shard in enumerate(shard_of_slot):
        (held[shard].add if shard < shards else spare.append)(slot)
    load = [sum(slot_bytes[s] for s in slots) for slots in held]
    mean = sum(slot_bytes) / shards
    for shard in range(shards):
        for slot in sorted(held[shard], key=lambda s: (-slot_bytes[s], s)):
            if 0 < slot_bytes[slot] <= load[shard] - mean:
                held[shard].remove(slot)
                load[shard] -= slot_bytes[slot]
                spare.append(slot)
    for slot in sorted(spare, key=lambda s: (-slot_bytes[s], s)):
        to = min(range(shards), key=lambda k: (load[k], k))
        held[to].add(slot)
        load[to] += slot_bytes[slot]
    for _ in range(len(shard_of_slot)):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        fitting = [s for s in held[high] if 0 < slot_bytes[s] < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[high].remove(slot)
        held[low].add(slot)
        load[high] -= slot_bytes[slot]
        load[low] += slot_bytes[slot]
    edited = list(shard_of_slot)
    for shard, slots in enumerate(held):
        for slot in slots:
            edited[slot] = shard
    return edited


def by_slot(values: list[int], slot: Column, kind: str = "bigint") -> Column:
    """Look up ``values[slot]``; the list becomes one constant of the plan."""
    return F.element_at(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), slot + 1)


def store_map(spark: SparkSession, folder: str, version: int, shard_of_slot: list[int], slot_bytes: list[int]) -> None:
    """Write one version of the map: virtual_slot, shard, bytes."""
    slot = F.col("id").cast("int")
    rows = spark.range(0, len(shard_of_slot), 1, 1).select(
        slot.alias("virtual_slot"), by_slot(shard_of_slot, slot, "int").alias("shard"), by_slot(slot_bytes, slot).alias("bytes")
    )
    rows.write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, list[int]]:
    """A stored version of the map, the latest if none is named: its number, and the shard of every virtual slot.

    Version 0 without slots if nothing is stored yet.
    """
    try:
        stored_maps = spark.read.parquet(folder)
    except AnalysisException as error:
        if version is None and error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0, []
        raise
    if version is None:
        version = stored_maps.agg(F.max("version")).first()[0]
    rows = stored_maps.where(F.col("version") == version).select("virtual_slot", "shard").collect()
    return version, [shard for _, shard in sorted(map(tuple, rows))]


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, virtual_slot, shard
    and slot, the row's place in its shard from 0 without gaps.  The latest map in
    ``map_folder`` is rebalanced by the bytes that its slots now hold, and stored as
    the next version if that moved any slot.  A folder without a map (a new shared one,
    if none is given) first gets version 1, which deals slots out in turn; a stored map
    keeps its own number of slots.  Null texts count as empty; repeated rows each keep a place;
    an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    map_folder = map_folder or new_folder(spark, "slot-map")
    version, current = load_map(spark, map_folder)
    slots = len(current) or slots
    text = F.coalesce(F.col("text"), F.lit(""))
    records = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            slot_of(slots=slots).alias("virtual_slot"),
        ),
        "shard-records",
    )
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for slot, size, rows in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        slot_bytes[slot], slot_rows[slot] = size, rows

    if not current:
        version, current = 1, [slot % shards for slot in range(slots)]
        store_map(spark, map_folder, version, current, slot_bytes)
    edited = rebalance(current, slot_bytes, shards)
    if edited != current:
        store_map(spark, map_folder, version + 1, edited, slot_bytes)

    before, filled = [0] * slots, [0] * shards
    for slot, shard in enumerate(edited):
        before[slot] = filled[shard]
        filled[shard] += slot_rows[slot]
    slot = F.col("virtual_slot")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.select(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        by_slot(edited, slot, "int").alias("shard"),
        (by_slot(before, slot) + place - 1).alias("slot"),
    )


def write_shards(docs: DataFrame, shard_of_slot: list[int], path: str) -> None:
    """Write whole documents into one folder per shard under a stored map.

    Rows move by (shard, slot group), so a large shard is written by several tasks.
    """
    slot = slot_of(slots=len(shard_of_slot))
    name = "_".join(["shard", *docs.columns]) if "shard" in docs.columns else "shard"
    placed = docs.withColumn(name, by_slot(shard_of_slot, slot, "int"))
    placed.repartition(F.col(name), F.pmod(slot, F.lit(64))).write.partitionBy(name).parquet(path)
