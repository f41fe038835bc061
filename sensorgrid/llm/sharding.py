"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are
shards.  Only the bytes per slot decide where slots go, so balancing looks at a
few thousand numbers whatever the size of the data.  The slot-to-shard map is a
small versioned table: rebalancing writes a new version that moves as few slots
as it can, and every record of a slot moves with it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; records without an id are spread by their text."""
    return F.pmod(F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int")


def plan_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """Map every slot to a shard so that the shards' bytes come out nearly equal.

    ``slot_bytes`` has ``slot, bytes`` with one row per slot.  Slots are placed from the largest down.  A slot of the
    ``current`` map (``slot, shard``) stays where it is while its shard has room, up to ``slack`` above the mean;
    every other slot goes to the shard with the fewest bytes.  Returns ``slot, bytes, shard``.
    """
    placed = slot_bytes.withColumn("old", F.lit(None).cast("int"))
    if current is not None:
        placed = slot_bytes.join(current.select("slot", F.col("shard").alias("old")), "slot", "left")
    gathered = placed.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "slot", "old")), asc=False).alias("items"),
        (F.sum("bytes") / shards * (1 + slack)).alias("room"),
    )

    def place(state: Column, item: Column) -> Column:
        loads, old = state["loads"], item["old"]
        stays = (old < shards) & (F.get(loads, old) + item["bytes"] <= F.col("room"))
        shard = F.when(stays, old).otherwise(F.array_position(loads, F.array_min(loads)).cast("int") - 1)
        new_loads = F.transform(loads, lambda load, i: load + F.when(i == shard, item["bytes"]).otherwise(0))
        entry = F.struct(item["slot"].alias("slot"), item["bytes"].alias("bytes"), shard.alias("shard"))
        return F.struct(new_loads.alias("loads"), F.concat(state["map"], F.array(entry)).alias("map"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<slot:int,bytes:bigint,shard:int>>").alias("map"),
    )
    return gathered.select(F.explode(F.aggregate("items", start, place)["map"]).alias("entry")).select("entry.*")


class SlotMap:
    """Versions of a slot-to-shard map, each in its own folder under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, plan: DataFrame, version: int) -> DataFrame:
        """Store ``plan`` as ``version`` and return it; a version that exists is never changed."""
        plan.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.path, f"version={version}"))
        return self.load(version)

    def load(self, version: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, f"version={version}"))

    def rebalance(self, slot_bytes: DataFrame, shards: int, version: int) -> DataFrame:
        """Edit the map before ``version`` for new slot sizes or another number of shards, and store the result."""
        return self.save(plan_slots(slot_bytes, shards, self.load(version - 1)), version)


def shard_records(records: DataFrame, slot_map: SlotMap, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Give every row of ``doc_id, text`` its shard and its place there, by a new map stored as version 0.

    A record counts its UTF-8 bytes plus 1; a null text has none.  Returns ``doc_id, size, text_crc32, shard, place,
    virtual_slot``; places run from 0 within each shard without gaps.  Repeated rows are separate records.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = records.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot"),
    )
    per_slot = sized.groupBy(F.col("virtual_slot").alias("slot")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")
    )
    plan = slot_map.save(plan_slots(per_slot.select("slot", "bytes"), shards), 0)
    # A shard's places are numbered slot by slot, so no task has to order a whole shard.
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        plan.join(per_slot.select("slot", "records"), "slot")
        .withColumn("start", F.coalesce(F.sum("records").over(before), F.lit(0)))
        .select(F.col("slot").alias("virtual_slot"), "shard", "start")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has at most ``slots`` rows.
    return (
        sized.withColumn("rank", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(starts), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).alias("place"), "virtual_slot")
    )
