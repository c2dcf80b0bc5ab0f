"""Approximate nearest neighbours by largest inner product, along shifted Hilbert curves.

Several random projections, each with a shift of its own, put the vectors in order
along a Hilbert curve. A curve is cut into ranges of equally many vectors. A query is
compared with the vectors of its range and of the ranges next to it, and the best
finds of all curves are merged by their exact scores.

The largest inner product becomes the least distance through one more coordinate,
which brings every vector to the length of the longest; queries have 0 there. Vectors
of similar length form a class with a longest one and ranges of its own, so that a few
long vectors don't push the others together. A query searches every class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.llm.hilbert import hilbert_keys
from timeclerk.llm.tables import read, saved

NEAREST = 20
CURVES = 10
#: Ranges of a curve. Fewer, hence larger, ranges find more. Vectors without any
#: clusters, the hardest kind, need as few as these to reach a recall of 0.9.
RANGES = 16
DIMENSIONS, BITS = 8, 5
#: The longest vector of a class is at most so many times as long as the others. The last
#: class takes all that are shorter still.
CLASS_WIDTH, CLASSES = 1.25, 24
#: Vectors compared at once; larger ranges are dealt out in parts of about this size.
PART_VECTORS = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def curve_keys(points: np.ndarray) -> np.ndarray:
    """The key of each point on every curve; points have length 1."""
    keys = np.empty((len(points), CURVES), np.int64)
    for curve in range(CURVES):
        rng = np.random.default_rng([7, curve])
        axes = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[0][:, :DIMENSIONS]
        placed = points @ axes * np.sqrt(points.shape[1]) + 4 + rng.uniform(0, 1, axes.shape[1])
        cells = np.clip(placed / 9 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        keys[:, curve] = hilbert_keys(cells, BITS)
    return keys


def _keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Keys of vectors that the additional coordinate brings to the given length."""
    for batch, lengths in batches:
        if not len(batch):
            yield pd.Series([], dtype=object)
            continue
        points = np.stack(batch).astype(float) / lengths.to_numpy()[:, None]
        extra = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        yield pd.Series(list(curve_keys(np.column_stack([points, extra]))))


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of one part of a range for each query that reaches it."""
    queries, found = group[group["is_query"]], group[~group["is_query"]]
    if not len(queries) or not len(found):
        return pd.DataFrame({"query_id": [], "found": [], "score": []}).astype({"query_id": int, "found": int})
    vectors, ids = np.stack(found["vector"]).astype(float), found["id"].to_numpy()
    keep = min(NEAREST + 1, len(ids))
    parts = []
    for start in range(0, len(queries), 512):
        some = queries.iloc[start : start + 512]
        scores = np.stack(some["vector"]).astype(float) @ vectors.T
        best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        parts.append(
            pd.DataFrame(
                {
                    "query_id": np.repeat(some["id"].to_numpy(), keep),
                    "found": ids[best].ravel(),
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                }
            )
        )
    return pd.concat(parts)


def nearest_neighbours(vectors: DataFrame, is_query: Column) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest others of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns don't matter. Ties go to
    the lesser vec_id. Null and zero vectors, and those with a null or infinite part,
    take no part; of rows that share a vec_id the one with the least vector counts.
    Equal vectors are searched once and stand for all their ids. With too few others a
    query gets those there are; an empty table gives an empty result.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    alike = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= NEAREST + 1)
    copies = saved(copies.withColumn("id", F.min("vec_id").over(Window.partitionBy("vector"))), "vector-copies")
    distinct = copies.filter("copy = 1").select("id", "vector")

    keys = F.pandas_udf(_keys, "array<long>")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    top = distinct.agg(F.max(length)).first()[0] or 1.0
    steps = F.floor(F.log(F.lit(top) / length) / math.log(CLASS_WIDTH))
    classed = distinct.withColumn("length", length).withColumn("class", F.least(steps, F.lit(CLASSES - 1)).cast("int"))
    sizes = {r["class"]: r for r in classed.groupBy("class").agg(F.max("length").alias("longest"), F.count("*").alias("n")).collect()}
    longest = F.element_at(F.array(*[F.lit(sizes[c].longest if c in sizes else 1.0) for c in range(CLASSES)]), F.col("class") + 1)
    keyed = saved(classed.select("id", "vector", "class", keys("vector", longest).alias("keys")), "vector-keys")
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = keyed.groupBy("class").agg(
        F.array(*[F.percentile_approx(F.col("keys")[c], shares, 1_000) for c in range(CURVES)]).alias("cuts")
    )
    rows_of_classes = []
    for row in cuts.collect():
        n = sizes[row["class"]].n
        # A small class has fewer ranges: each joins as many of the finest as the step.
        step = next(step for step in (1, 2, 4, 8, RANGES) if step == RANGES or n * step >= 100 * RANGES)
        ranges = RANGES // step
        parts = -(-n // (ranges * PART_VECTORS))
        rows_of_classes.append((row["class"], ranges, parts, [own[step - 1 :: step] for own in row["cuts"]]))
    classes = F.broadcast(
        vectors.sparkSession.createDataFrame(rows_of_classes, "class int, ranges int, parts long, cuts array<array<long>>")
    )
    key_range = F.size(F.filter(F.col("cuts")[F.col("curve")], lambda cut: cut < F.col("key")))

    searched = keyed.select("id", "vector", "class", F.posexplode("keys").alias("curve", "key")).join(classes, "class").select(
        "id", "vector", "class", "curve", key_range.alias("range"), F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(False).alias("is_query")
    )
    asked = rows.filter(is_query).select(F.col("vec_id").alias("id"), "vector")
    asked = asked.withColumn("keys", keys("vector", length)).select("id", "vector", F.posexplode("keys").alias("curve", "key"))
    reached = (
        asked.crossJoin(classes)
        .withColumn("own", key_range)
        .withColumn("range", F.explode(F.array(*[F.col("own") + step for step in (-1, 0, 1)])))
        .filter("range >= 0 AND range < ranges")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", "vector", "class", "curve", "range", "part", F.lit(True).alias("is_query"))
    )
    found = (
        searched.unionByName(reached)
        .groupBy("class", "curve", "range", "part")
        .applyInPandas(_compare, "query_id long, found long, score double")
        .groupBy("query_id", "found")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(copies.select(F.col("id").alias("found"), "vec_id"), "found")
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= NEAREST)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
