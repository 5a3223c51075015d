"""Shards of near-equal size through a fixed set of virtual slots.

A record's hash names one of a few thousand slots for good. Which shard holds a
slot is written in a small versioned map; rebalancing edits that map and moves
whole slots, so records are never hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import documents, free_name
from tessera.session import new_run_root
from tessera.sinks.tables import path_exists

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, version int"


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text (0 for null) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a document; rows equal in id and text share one."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: the largest slot left goes to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance_slots(current: dict[int, int], sizes: dict[int, int], shards: int,
                    tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new sizes or another number of shards, moving few slots.

    Slots of shards that no longer exist move first. Then each step moves one slot
    from the heaviest to the lightest shard, the largest that is not bigger than half
    their difference, until that difference is within ``tolerance`` of a shard's mean load.
    """
    placed = dict(current)
    loads = dict.fromkeys(range(shards), 0)
    homeless = [slot for slot, shard in placed.items() if shard >= shards]
    for slot, shard in placed.items():
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    for slot in sorted(homeless, key=lambda s: -sizes.get(s, 0)):
        placed[slot] = min(loads, key=loads.get)
        loads[placed[slot]] += sizes.get(slot, 0)
    while True:
        heavy, light = max(loads, key=loads.get), min(loads, key=loads.get)
        room = (loads[heavy] - loads[light]) / 2
        movable = [s for s, shard in placed.items() if shard == heavy and 0 < sizes.get(s, 0) <= room]
        if not movable or loads[heavy] - loads[light] <= tolerance * sum(loads.values()) / shards:
            return placed
        slot = max(movable, key=lambda s: (sizes[s], -s))
        placed[slot] = light
        loads[heavy] -= sizes[slot]
        loads[light] += sizes[slot]


def save_map(spark: SparkSession, path: str, placed: dict[int, int]) -> int:
    """Store a map as the next version under ``path`` and return its number."""
    version = 1 + max([0, *(r[0] for r in _versions(spark, path))])
    rows = [(slot, shard, version) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def _versions(spark: SparkSession, path: str) -> list:
    if not path_exists(spark, path):
        return []
    return spark.read.schema(MAP_SCHEMA).parquet(path).select("version").distinct().collect()


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """A stored map, the latest version unless one is named; empty before the first."""
    versions = [r[0] for r in _versions(spark, path)]
    if not versions:
        return {}
    wanted = max(versions) if version is None else version
    rows = spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == wanted)
    return {r["slot"]: r["shard"] for r in rows.collect()}


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """The documents with ``virtual_slot, shard, position``, and the map they follow stored.

    The latest map under ``map_path`` is edited where sizes or the shard count
    changed; without one, a first map is made. ``position`` numbers the rows of a
    shard from 0 without gaps, slot by slot. Null ids and texts are hashed like
    any value. Only the bytes and rows of each slot, a fixed number, reach the driver.
    """
    spark = docs.sparkSession
    text_key = free_name(docs, "text_key")
    rows = docs.withColumn("virtual_slot", virtual_slot(slots)).withColumn(text_key, F.xxhash64("text"))
    totals = {r[0]: (r[1], r[2]) for r in
              rows.groupBy("virtual_slot").agg(F.sum(record_size(F.col("text"))), F.count("*")).collect()}
    sizes = {slot: size for slot, (size, _) in totals.items()}
    stored = load_map(spark, map_path)
    placed = rebalance_slots(stored, sizes, shards) if stored else assign_slots(sizes, shards, slots)
    if placed != stored:
        save_map(spark, map_path, placed)
    following = dict.fromkeys(range(shards), 0)
    places = []
    for slot, shard in sorted(placed.items()):
        places.append((slot, shard, following[shard]))
        following[shard] += totals.get(slot, (0, 0))[1]
    table = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, first_position long"))
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", text_key)
    return (rows.join(table, "virtual_slot")
            .withColumn("position", F.col("first_position") + F.row_number().over(order) - 1)
            .drop("first_position", text_key))


def shard_documents_job(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard and position of every document, with shards near equal in bytes."""
    # Measured before the rows are shuffled, so that the texts stay where they are.
    docs = documents(spark, root).select("doc_id", "text", record_size(F.col("text")).alias("size"),
                                         F.crc32("text").alias("text_crc32"))
    sharded = shard_documents(docs, shards, new_run_root(spark, "slot-map"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
