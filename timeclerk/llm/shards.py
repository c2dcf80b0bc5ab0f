"""Contiguous shards of near equal size, with equal texts kept together.

Texts are ordered by a hash, equal texts being one atomic group. The smallest
shard capacity that fits is found by binary search: each try fills shards greedily
in order, and the capacity holds if no more shards are needed than allowed.

So that a corpus of any size fits on one machine for the search, groups that are
neighbours in hash order form at most ``BLOCKS`` blocks, and only the blocks' sums
are collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.llm.tables import read
from timeclerk.llm.words import text_or_empty

#: Blocks in hash order; bounds what the search collects.
BLOCKS = 1 << 14
#: Parts into which the rows of a block are dealt for numbering, so that a text
#: with very many copies isn't numbered by one task.
PARTS = 16


def shard_ends(totals: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard that starts at group ``start`` must end; ``totals`` starts with 0."""
    return int(np.searchsorted(totals, totals[start] + capacity, side="right")) - 1


def shards_needed(totals: np.ndarray, capacity: int, most: int) -> int:
    """Shards that filling greedily takes, or ``most`` + 1 if that doesn't do."""
    start, used = 0, 0
    while start < len(totals) - 1 and used <= most:
        start, used = shard_ends(totals, start, capacity), used + 1
    return used


def smallest_capacity(sizes: np.ndarray, n_shards: int) -> int:
    """The least size of the largest shard over all contiguous partitions."""
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low = int(max(sizes.max(initial=0), -(-totals[-1] // n_shards)))
    high = low + int(sizes.max(initial=0))
    while low < high:
        middle = (low + high) // 2
        if shards_needed(totals, middle, n_shards) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each group, none above the smallest capacity.

    Within that capacity each cut is placed where the rest divides most evenly;
    filling every shard to the brim would leave the last one short.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    totals = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(sizes, n_shards)
    earliest = [len(sizes)]  # from where on the remaining shards can still take everything
    for _ in range(n_shards):
        earliest.append(int(np.searchsorted(totals, totals[earliest[-1]] - capacity, side="left")))
    ends, start = [], 0
    for left in range(n_shards, 0, -1):
        even = totals[start] + (totals[-1] - totals[start]) / left
        nearest = int(np.abs(totals - even).argmin())
        start = min(max(nearest, earliest[left - 1], start), shard_ends(totals, start, capacity))
        ends.append(start)
    return np.searchsorted(ends, np.arange(len(sizes)), side="right").astype(np.int32)


def assign_shards(rows: DataFrame, group: Column, size: Column, n_shards: int = 8) -> DataFrame:
    """``rows`` as a struct column ``row``, each with its ``shard`` and ``slot``.

    Rows of one group share a shard; slots number the rows of a shard from 0 without
    gaps. A null size counts as 0. An empty table gives an empty result, and shards
    stay empty when there are fewer groups. Equal rows each get a slot of their own.
    """
    key = F.xxhash64(group)
    placed = rows.select(
        F.struct("*").alias("row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(key, 64 - BLOCKS.bit_length() + 1).cast("int").alias("block"),
        key.alias("key"),
        F.pmod(F.xxhash64(F.struct("*"), F.lit(1)), F.lit(PARTS)).cast("int").alias("part"),
    )
    sums = (
        placed.groupBy("block", "part")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .toPandas()
        .sort_values(["block", "part"], ignore_index=True)
    )
    blocks = sums.groupby("block")["size"].sum()
    shard = dict(zip(blocks.index, cut(blocks.to_numpy(), n_shards).tolist()))
    sums["shard"] = sums["block"].map(shard)
    sums["first_slot"] = sums.groupby("shard")["n"].cumsum() - sums["n"]
    spark = rows.sparkSession
    starts = spark.createDataFrame(
        sums[["block", "part", "shard", "first_slot"]].astype("int64"),
        "block int, part int, shard int, first_slot long",
    )
    order = Window.partitionBy("block", "part").orderBy("key", F.xxhash64("row"))
    return (
        placed.join(starts, ["block", "part"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(order) - 1)
        .select("row", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, copies of a text together."""
    text = text_or_empty(F.col("text"))
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(docs, F.col("text_hash"), F.col("size")).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
