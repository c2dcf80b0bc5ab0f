"""Consecutive keys for appended rows, without funnelling rows through one task.

A global ``row_number()`` would put every row in a single partition. Instead
rows are numbered within buckets of an order-preserving leading key (for
attendance, the date), and each bucket is shifted by the number of rows in
the buckets before it. Only the per-bucket counts, one row per bucket, are
ordered globally.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.operators.lookups import broadcast_if_small


def assign_consecutive_ids(
    rows: DataFrame,
    id_col: str,
    first_id: int,
    bucket_col: str,
    order_cols: list[str],
    sub_bucket_width: int | None = 1 << 16,
) -> DataFrame:
    """Give ``rows`` ids ``first_id, first_id + 1, ...`` in (bucket_col, *order_cols) order.

    Each ``bucket_col`` value is split further by ``order_cols[0] div
    sub_bucket_width`` (an order-preserving cut of a numeric first sort key),
    so one busy date is numbered by several tasks. Only the per-bucket counts,
    one row per bucket, are ordered in a single task.
    """
    keys = [bucket_col]
    x = rows
    if sub_bucket_width and order_cols:
        x = x.withColumn("_sub", F.floor(F.col(order_cols[0]) / F.lit(sub_bucket_width)))
        keys.append("_sub")
    counts = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = x.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(broadcast_if_small(offsets), keys)
        .withColumn(id_col, (F.lit(first_id) + F.col("_offset") + F.col("_rn") - F.lit(1)).cast("bigint"))
        .drop("_rn", "_offset", "_sub")
    )


def assign_ids_by_range(ranged: DataFrame, id_col: str, first_id: int, range_col: str, order_by: list[str]) -> DataFrame:
    """Give rows consecutive ids in ``order_by`` order where hardly any value repeats.

    ``ranged`` is what ``by_range`` made, written and read again. Each range is numbered
    on its own and continues after the ranges before it, whose sizes (one number for each
    range) are all that the driver sees.
    """
    sizes = sorted((r[range_col], r["count"]) for r in ranged.groupBy(range_col).count().collect())
    starts = accumulate((n for _, n in sizes), initial=first_id)
    offsets = [(part, start) for (part, _), start in zip(sizes, starts)]
    offsets = ranged.sparkSession.createDataFrame(offsets, f"{range_col} int, _start bigint")
    place = F.row_number().over(Window.partitionBy(range_col).orderBy(*order_by))
    numbered = ranged.withColumn("_place", place).join(F.broadcast(offsets), range_col)
    return numbered.withColumn(id_col, F.col("_start") + F.col("_place") - F.lit(1)).drop("_place", "_start", range_col)


def by_range(rows: DataFrame, range_col: str, order_by: list[str]) -> DataFrame:
    """``rows`` cut into ranges of ``order_by`` of about equal size, numbered in ``range_col``.

    Cuts are sampled, so write the result before using it twice.
    """
    return rows.repartitionByRange(*order_by).withColumn(range_col, F.spark_partition_id())


def next_id(df: DataFrame, id_col: str) -> int:
    """One above the largest ``id_col`` (1 for an empty table); a single scalar."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
