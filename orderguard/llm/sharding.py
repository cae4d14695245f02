"""Sharding by fixed virtual slots and a stored map from slots to shards.

Every record hashes into one of a fixed number of slots.  Bytes are summed per slot,
and whole slots are dealt to shards so that the shards' bytes are near equal.  The map
is stored in versions: when data grow or a shard is added, a new version moves as few
slots as it can, and readers of an older version still find their records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records never change their slot, so this number is fixed for the life of a corpus.
SLOTS = 8192
#: A shard may exceed the mean by this share before slots leave it.
TOLERANCE = 0.01


def slot_of(doc_id: Column, text: Column) -> Column:
    """The virtual slot of a record; copies with ids of their own fall into different slots."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def deal_slots(slot_bytes: dict[int, int], n_shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of every slot, near equal in bytes.

    Slots stay where ``current`` has them, but for those of shards that no longer exist
    and the smallest ones of shards that are too full.  The slots to place go to the
    emptiest shard, largest first.  Works on ``SLOTS`` numbers whatever the corpus holds.
    """
    placed = {s: shard for s, shard in (current or {}).items() if shard < n_shards}
    bytes_of = {s: slot_bytes.get(s, 0) for s in range(SLOTS)}
    most = sum(bytes_of.values()) / n_shards * (1 + TOLERANCE)
    full = [0] * n_shards
    for slot, shard in placed.items():
        full[shard] += bytes_of[slot]
    for slot in sorted(placed, key=lambda s: (bytes_of[s], s)):
        if full[placed[slot]] > most and bytes_of[slot]:
            full[placed.pop(slot)] -= bytes_of[slot]
    heap = [(n, shard) for shard, n in enumerate(full)]
    heapq.heapify(heap)
    for slot in sorted((s for s in bytes_of if s not in placed), key=lambda s: (-bytes_of[s], s)):
        n, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (n + bytes_of[slot], shard))
    return placed


def store_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Add a version (1, 2, ...) of the map to the folder ``path``; fails if it exists."""
    spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(slot, shard) of a version, the latest unless told otherwise."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("slot", "shard")


def shard_records(records: DataFrame, path: str, n_shards: int) -> DataFrame:
    """``records`` (virtual_slot, size and others) with their shard and place in it.

    Deals the slots by the latest map under ``path``, if there is one, and stores the new
    map there as the next version.  ``place`` counts the records of a shard from 0 without
    gaps: slot by slot, and by doc_id and text_crc32 within a slot.
    """
    spark = records.sparkSession
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    version, current = 0, None
    if stored:
        version = spark.read.parquet(path).agg(F.max("version")).first()[0]
        current = {r["slot"]: r["shard"] for r in read_map(spark, path, version).collect()}
    placed = deal_slots({r["virtual_slot"]: r["bytes"] for r in sums}, n_shards, current)
    store_map(spark, path, version + 1, placed)

    rows_of, next_place, firsts = {r["virtual_slot"]: r["n"] for r in sums}, [0] * n_shards, []
    for slot, shard in sorted(placed.items()):
        firsts.append((slot, shard, next_place[shard]))
        next_place[shard] += rows_of.get(slot, 0)
    firsts = spark.createDataFrame(firsts, "virtual_slot int, shard int, first long")
    within = F.expr("row_number() over (partition by virtual_slot order by doc_id, text_crc32)")
    return (records.withColumn("within", within).join(F.broadcast(firsts), "virtual_slot")
            .withColumn("place", F.col("first") + F.col("within") - 1).drop("first", "within"))


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) per row: size is UTF-8 bytes plus 8 for the id.

    A null text counts as empty.  Null and repeated ids are ordinary records.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col(id_column), text).alias("virtual_slot"))
