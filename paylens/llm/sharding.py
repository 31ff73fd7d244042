"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots that never changes. A small, versioned map says
which shard holds each slot. Rebalancing, or adding a shard, edits the map and moves
whole slots; no record is hashed again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.session import checkpoint_root


def text_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of a text plus one; NULL counts as no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_crc32(text: str | Column = "text") -> Column:
    """CRC-32 of the UTF-8 bytes; NULL counts as no bytes."""
    return F.crc32(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def slot_of(slots: int, *keys: str | Column) -> Column:
    """The virtual slot of a record, from a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def rebalanced(sizes: list[int], shards: int, now: list[int] | None = None) -> list[int]:
    """Shard of every slot, so that shards hold nearly equal totals of ``sizes``.

    Starts from the map ``now``. A shard keeps its slots, large ones first, as long as
    they fit an equal share; the others go, large ones first, to the lightest shard.
    Ties go to the smaller slot or shard, so the result is reproducible.
    """
    share = sum(sizes) / shards
    totals, placed = [0] * shards, [-1] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot))
    for slot in order if now else []:
        if now[slot] < shards and totals[now[slot]] + sizes[slot] <= share:
            placed[slot] = now[slot]
            totals[now[slot]] += sizes[slot]
    lightest = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(lightest)
    for slot in order:
        if placed[slot] < 0:
            total, placed[slot] = heapq.heappop(lightest)
            heapq.heappush(lightest, (total + sizes[slot], placed[slot]))
    return placed


def write_slot_map(spark: SparkSession, folder: str, version: int, shards: list[int], rows: list[int]) -> DataFrame:
    """Store version ``version`` of the map and return it: (slot, shard, first_place).

    ``rows`` are the slots' record counts; ``first_place`` numbers the records of a shard
    through its slots. A stored version is never overwritten.
    """
    table = F.from_json(F.lit(str([[s, r] for s, r in zip(shards, rows, strict=True)])), "array<array<long>>")
    entry = F.element_at(table, F.col("id").cast("int") + 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    target = f"{folder}/version={version}"
    (
        spark.range(0, len(shards), 1, 1)
        .select(F.col("id").cast("int").alias("virtual_slot"), entry[0].cast("int").alias("shard"), entry[1].alias("rows"))
        .withColumn("first_place", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .write.parquet(target)
    )
    return spark.read.parquet(target)


def latest_slot_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored version of the map."""
    versions = spark.read.parquet(folder)
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar())


def sharded(
    records: DataFrame, size: str | Column, keys: list[str], map_folder: str, shards: int = 16, slots: int = 4096, number: bool = True
) -> DataFrame:
    """``records`` with ``virtual_slot``, ``shard`` and, if ``number``, their place ``slot``
    in the shard, gapless from 0.

    The first version of the map deals slots out in turn; the second is edited so that
    shards are nearly equal in ``size``. Columns of these names are replaced. Records with
    equal keys share a slot, NULL being a key like any other. An empty table stays empty.
    Only the map, with one row per slot, is gathered and broadcast.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    kept = [c for c in records.columns if c not in ("virtual_slot", "shard", "slot")]
    placed = records.select(F.struct(*kept).alias("row"), slot_of(slots, *keys).alias("virtual_slot"))
    found = records.groupBy(slot_of(slots, *keys)).agg(F.sum(size), F.count("*"))
    found = {r[0]: r[1:] for r in found.collect()}
    sizes, rows = zip(*(found.get(slot, (0, 0)) for slot in range(slots)), strict=True)
    even = [slot % shards for slot in range(slots)]
    write_slot_map(spark, map_folder, 1, even, list(rows))
    slot_map = write_slot_map(spark, map_folder, 2, rebalanced(list(sizes), shards, even), list(rows))
    placed = placed.join(F.broadcast(slot_map.drop("rows")), "virtual_slot")
    if number:
        place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*[F.col("row")[k] for k in keys]))
        placed = placed.withColumn("slot", F.col("first_place") + place - 1)
    return placed.select("row.*", "virtual_slot", "shard", *["slot"] * number)
