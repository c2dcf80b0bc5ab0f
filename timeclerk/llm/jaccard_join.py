"""Near-duplicate texts: pairs whose five-word shingles have a Jaccard similarity of 0.8.

1. Equal texts count once. Each text gets MinHash values, and texts that agree in
   all values of a band are linked to the least of them.
2. The connected components of those links hold every candidate pair. A component of
   any size is cut into blocks, and each pair of blocks is one small group of texts.
3. In a group, pairs are compared a few MinHash values at a time. A pair is dropped
   once the posterior probability that it reaches the threshold falls below the
   tolerance. Those that remain are verified on their whole sets of shingles.

Pairs never leave a group: it returns the links of each text as a number, and to
which texts of the group it is connected as one root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.llm.components import connected_components
from timeclerk.llm.shingles import shingle_batches
from timeclerk.llm.tables import read, saved
from timeclerk.llm.words import text_or_empty

THRESHOLD = 0.8
#: A pair at the threshold shares no band, and is missed, once in 20,000 times.
BANDS, BAND_VALUES = 32, 6
#: MinHash values compared before a pair is judged again.
STEP = 24
#: Probability of being near enough below which a pair is dropped.
TOLERANCE = 1e-5
BLOCK_TEXTS = 256

_random = np.random.default_rng(2011)
FACTORS = _random.integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)
BAND_FACTORS = _random.integers(1, 1 << 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_TERMS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def min_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The MinHash values of each text that has shingles, one text a row."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    values = np.empty((len(starts), len(FACTORS)), np.uint64)
    if len(starts):
        for k, (factor, term) in enumerate(zip(FACTORS, TERMS)):
            values[:, k] = np.minimum.reduceat(shingles * factor + term, starts)
    return values


def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """One key for each band of a text; null for a text without words."""
    for texts in batches:
        keys = []
        for shingles, counts in shingle_batches(texts):
            values = min_hashes(shingles, counts).reshape(-1, BANDS, BAND_VALUES) >> np.uint64(5)
            found = iter(((values * BAND_FACTORS).sum(axis=2, dtype=np.uint64) + BAND_TERMS).view(np.int64))
            keys += [next(found) if count else None for count in counts]
        yield pd.Series(keys, dtype=object)


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values: the fewest matches with which a pair goes on.

    With every similarity equally likely beforehand, the posterior after ``m`` matches
    of ``n`` has the density ``s**m * (1 - s)**(n - m)``.
    """
    similarity = (np.arange(10_000) + 0.5) / 10_000
    least = {}
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(similarity) + (n - m) * np.log1p(-similarity)
            density = np.exp(density - density.max())
            if density[similarity >= threshold].sum() >= tolerance * density.sum():
                least[n] = m
                break
    return least


def near_pairs(left: list[int], right: list[int], sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """The pairs (i of ``left``, j of ``right``, i before j) at the threshold or above."""
    pairs = np.array(np.meshgrid(left, right, indexing="ij")).reshape(2, -1)
    pairs = pairs[:, pairs[0] < pairs[1]] if left is right else pairs
    matches = np.zeros(pairs.shape[1], int)
    for compared, least in least_matches().items():
        step = slice(compared - STEP, compared)
        matches += (values[pairs[0], step] == values[pairs[1], step]).sum(axis=1)
        pairs, matches = pairs[:, matches >= least], matches[matches >= least]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    sizes = np.array([len(s) for s in sets])
    known, keep = np.zeros(sum(sizes), bool), np.zeros(pairs.shape[1], bool)
    firsts, begin = np.unique(pairs[0], return_index=True)
    for i, own in zip(firsts, np.split(np.arange(pairs.shape[1]), begin[1:])):
        others = pairs[1, own]
        known[codes[i]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(known[np.concatenate([codes[j] for j in others])], starts, dtype=int)
        known[codes[i]] = False
        keep[own] = common >= THRESHOLD * (sizes[i] + sizes[others] - common) - 1e-9
    return pairs[:, keep]


def _compare_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Links within one block, or between two: per text a number and a root."""
    group = group.reset_index(drop=True)
    parts = list(shingle_batches(group["text"]))
    shingles, counts = (np.concatenate(part) for part in zip(*parts))
    values = min_hashes(shingles, counts)
    sets = [np.unique(s) for s in np.split(shingles, np.cumsum(counts)[:-1])]
    blocks = [group.index[group["block"] == b].tolist() for b in sorted(set(group[["low", "high"]].iloc[0]))]
    first, second = near_pairs(blocks[0], blocks[-1], sets, values)
    copies, root = group["copies"].to_numpy(), np.arange(len(group))
    texts = np.bincount(first, minlength=len(group)) + np.bincount(second, minlength=len(group))
    rows = np.bincount(first, copies[second], len(group)) + np.bincount(second, copies[first], len(group))
    while True:
        least = np.minimum(root[first], root[second])
        after = root.copy()
        np.minimum.at(after, first, least)
        np.minimum.at(after, second, least)
        if (after == root).all():
            break
        root = after
    ids = group["id"].to_numpy()
    return pd.DataFrame({"id": ids, "root": ids[root], "texts": texts, "rows": rows.astype(int)})


def near_duplicates(texts: DataFrame) -> DataFrame:
    """``id``, ``class`` and the links of every text that has a near duplicate.

    ``texts`` has ``id``, equal for equal texts only, and ``text``; rows may repeat.
    ``linked_texts`` counts the different texts at the threshold or above and
    ``linked_rows`` the rows that hold them. ``class`` is the least id of all texts
    connected by links. Texts without words have no links; a text of fewer than five
    words is near only to texts of the same words.
    """
    bands = F.pandas_udf(_bands, "array<long>")
    banded = saved(texts.select("id", bands("text").alias("bands")).groupBy("id", "bands").count(), "text-bands")
    keys = banded.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    links = keys.join(shared, "band").filter("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    candidates = connected_components(links)

    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    numbered = (
        candidates.join(candidates.groupBy("component").agg(F.count("*").alias("n")), "component")
        .join(banded.groupBy("id").agg(F.sum("count").alias("copies")), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("blocks", blocks)
    )
    once = Window.partitionBy("id").orderBy(F.lit(1))
    members = (
        texts.join(numbered, "id")
        .withColumn("copy", F.row_number().over(once))
        .filter("copy = 1")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("id", "text", "copies", "component", "block", "low", "high")
    )
    found = saved(
        members.groupBy("component", "low", "high").applyInPandas(
            _compare_blocks, "id long, root long, texts long, rows long"
        ),
        "text-links",
    )
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("texts").alias("linked_texts"), F.sum("rows").alias("linked_rows"))
    return classes.join(counts, "id").withColumnRenamed("component", "class")


def keep_one_of_each_class(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` without near duplicates: of each class the row that is least in ``order`` stays.

    All columns stay as they were. Equal texts are one class, null and empty ones
    included. Of rows equal in text and order one stays; rows with a null in ``order``
    give way to others.
    """
    content = text_or_empty(F.col(text))
    rows = docs.select(
        F.struct("*").alias("row"), content.alias("text"), F.xxhash64(content).alias("id"), F.col(order).alias("order")
    ).withColumn("row_key", F.xxhash64("order", "id"))
    classes = near_duplicates(rows.select("id", "text"))
    place = F.struct(F.col("order").isNull(), "order", "row_key")
    kept = (
        rows.select("id", "order", "row_key")
        .join(classes.select("id", "class"), "id", "left")
        .groupBy(F.coalesce("class", "id"))
        .agg(F.min(place).alias("least"))
        .select("least.row_key")
    )
    once = Window.partitionBy("row_key").orderBy(F.xxhash64("row"))
    return (
        rows.select("row", "row_key")
        .join(kept, "row_key")
        .withColumn("place", F.row_number().over(once))
        .filter("place = 1")
        .select("row.*")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links.

    ``class_id`` is the least doc_id of the class, ``n_links`` the number of other
    documents near to this one, copies included, and ``n_texts`` how many different
    texts those other than copies hold.
    """
    text = text_or_empty(F.col("text"))
    docs = read(spark, data_dir, "documents").select("doc_id", text.alias("text"), F.xxhash64(text).alias("id"))
    classes = near_duplicates(docs.select("id", "text"))
    copies = docs.groupBy("id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"))
    texts = saved(
        copies.join(classes, "id", "left").select(
            "id",
            "least",
            F.coalesce("class", "id").alias("class"),
            (F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))).alias("n_links"),
            F.coalesce("linked_texts", F.lit(0)).alias("n_texts"),
        ),
        "text-classes",
    )
    named = texts.join(texts.groupBy("class").agg(F.min("least").alias("class_id")), "class")
    return docs.select("doc_id", "id").join(named, "id").select("doc_id", "class_id", "n_links", "n_texts")
