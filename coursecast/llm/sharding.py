"""Sharding by fixed virtual slots.

Records hash into a few thousand slots for good; only the small slot-to-shard
map changes.  The map is built from the bytes in each slot and stored by
version, so a rebalance moves few slots and every reader can name the version
it used.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def measured_records(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, stored size (UTF-8 bytes and a line end), checksum and virtual slot of each record.

    A NULL text has no bytes.  Records with a NULL key share one slot.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key), (F.octet_length(content) + 1).cast("bigint").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows by virtual slot; at most one entry per slot reaches the driver."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["size"], r["n"]) for r in rows}


def new_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Shard of every slot: the largest slot goes to the emptiest shard, and so on."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return placed


def rebalanced(current: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new loads or a new shard count, moving as few bytes as it takes.

    Slots of shards that no longer exist move first; then the fullest shard
    gives slots to the emptiest until they differ by at most ``tolerance`` of
    the mean, or no move helps.
    """
    placed = dict(current)
    load = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        if shard < shards:
            load[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in placed.items() if shard >= shards), key=lambda s: (-sizes.get(s, 0), s)):
        placed[slot] = min(load, key=lambda s: (load[s], s))
        load[placed[slot]] += sizes.get(slot, 0)
    allowed = tolerance * sum(load.values()) / shards
    while True:
        low, high = min(load, key=lambda s: (load[s], s)), max(load, key=lambda s: (load[s], -s))
        gap = load[high] - load[low]
        moves = [(sizes[s], s) for s, shard in placed.items() if shard == high and 0 < sizes.get(s, 0) < gap]
        if gap <= allowed or not moves:
            return placed
        size, slot = min(moves, key=lambda m: (abs(m[0] - gap / 2), m[1]))
        placed[slot] = low
        load[low] += size
        load[high] -= size


def store_map(spark: SparkSession, placed: dict[int, int], version: int, path: str) -> None:
    """Write one version of the map; each version is a partition of the table at ``path`` and is never rewritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int").coalesce(1)
    rows.write.mode("error").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """A version of the map, by default the latest."""
    table = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return version, {r["virtual_slot"]: r["shard"] for r in table.where(F.col("version") == version).collect()}


def kept_map(spark: SparkSession, sizes: dict[int, int], shards: int, path: str) -> dict[int, int]:
    """The map to use now: the latest version at ``path``, edited for new sizes or another number of shards.

    The first call makes version 0.  An edit that moves a slot becomes the next
    version; without one the version in force stays.
    """
    try:
        version, current = load_map(spark, path)
    except AnalysisException:  # nothing is stored yet
        version, current = -1, None
    placed = new_map(sizes, shards) if current is None else rebalanced(current, sizes, shards)
    if placed != current:
        store_map(spark, placed, version + 1, path)
    return placed


def assign_shards(spark: SparkSession, records: DataFrame, placed: dict[int, int], loads: dict[int, tuple[int, int]],
                  key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    A record's place is the number of rows in the shard's earlier virtual slots
    plus its rank within its own, so no task sorts a whole shard.
    """
    seen: dict[int, int] = {}
    rows = []
    for slot in sorted(loads):
        shard = placed[slot]
        rows.append((slot, shard, seen.get(shard, 0)))
        seen[shard] = seen.get(shard, 0) + loads[slot][1]
    places = F.broadcast(spark.createDataFrame(rows, "virtual_slot int, shard int, _before bigint"))  # a row per slot
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32"))
    return (records.withColumn("_rank", rank).join(places, "virtual_slot")
            .withColumn("slot", F.col("_before") + F.col("_rank") - 1).drop("_before", "_rank"))
