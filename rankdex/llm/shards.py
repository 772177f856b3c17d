"""Shards of near equal size from fixed virtual slots.

Records are hashed into a fixed number of slots, once and for all. Only the
small slot-to-shard map changes: rebalancing moves whole slots from full to
empty shards and stores the edited map as a new version, so a record moves
only if its slot does.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved
from rankdex.plans.store import new_run_folder

SLOTS = 8192


def slot_of(column: str, slots: int = SLOTS) -> F.Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(column), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: shard_of[slot] is the slot's shard."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def first(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        return cls(1, shards, tuple(slot % shards for slot in range(slots)))

    def rebalanced(self, slot_bytes: dict[int, int], shards: int | None = None) -> SlotMap:
        """The next version, for as many shards as now or another number.

        The fullest shard gives the emptiest one the slot closest to half the
        gap between them until no move makes them more even. Slots of shards
        that no longer exist go to the emptiest ones first.
        """
        shards = shards or self.shards
        shard_of = list(self.shard_of)
        held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
        load = [0] * shards
        homeless = []
        for slot, shard in enumerate(shard_of):
            size = slot_bytes.get(slot, 0)
            if shard < shards:
                held[shard].append((size, slot))
                load[shard] += size
            else:
                homeless.append((size, slot))
        for own in held:
            own.sort()

        def give(size: int, slot: int, shard: int) -> None:
            insort(held[shard], (size, slot))
            load[shard] += size
            shard_of[slot] = shard

        for size, slot in sorted(homeless, reverse=True):
            give(size, slot, load.index(min(load)))
        while True:
            full, empty = load.index(max(load)), load.index(min(load))
            gap = load[full] - load[empty]
            near = bisect_right(held[full], (gap // 2, len(shard_of)))
            fits = [held[full][i] for i in (near - 1, near) if 0 <= i < len(held[full]) and 0 < held[full][i][0] < gap]
            if not fits:
                return SlotMap(self.version + 1, shards, tuple(shard_of))
            size, slot = min(fits, key=lambda x: abs(2 * x[0] - gap))
            held[full].remove((size, slot))
            load[full] -= size
            give(size, slot, empty)


def write_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Stores a version under the folder, beside the earlier ones."""
    rows = [(slot_map.shards, slot, shard) for slot, shard in enumerate(slot_map.shard_of)]
    frame = spark.createDataFrame(rows, "shards int, slot int, shard int")
    frame.coalesce(1).write.parquet(f"{folder}/version={slot_map.version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """Reads a version, the newest unless one is named."""
    rows = spark.read.parquet(folder)
    version = version or rows.agg(F.max("version")).first()[0]
    rows = sorted((r.slot, r.shard, r.shards) for r in rows.where(F.col("version") == version).collect())
    return SlotMap(version, rows[0][2], tuple(r[1] for r in rows))


def shard_documents(documents: DataFrame, shards: int = 8, folder: str | None = None) -> DataFrame:
    """Puts every document into a shard; sizes in bytes come out near equal.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard, position (gapless from 0 within the shard),
    virtual_slot and map_version. The map continues the newest version in
    folder, or starts in a new shared folder. Repeated rows are separate
    records of one slot; a null doc_id has a slot too; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    records = saved(documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot"),
    ), "shard-records")
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    if folder is None:
        folder = new_run_folder(spark, "slot-map")
        write_map(spark, SlotMap.first(shards), folder)
    slot_map = read_map(spark, folder).rebalanced({r.virtual_slot: r.bytes for r in totals}, shards)
    write_map(spark, slot_map, folder)

    filled = [0] * shards
    placed = []
    for r in sorted(totals):
        shard = slot_map.shard_of[r.virtual_slot]
        placed.append((r.virtual_slot, shard, filled[shard]))
        filled[shard] += r.rows
    starts = spark.createDataFrame(placed, "virtual_slot int, shard int, start long")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return records.withColumn("n", F.row_number().over(order)).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("n") - 1).alias("position"),
        "virtual_slot", F.lit(slot_map.version).alias("map_version"))
