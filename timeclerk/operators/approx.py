"""Approximate aggregates for dashboards over long histories.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
each task keeps one bounded sketch per group and only sketches are shuffled,
so the cost does not grow with the number of distinct employees. Small sets
stay in the sketch's exact coupon modes, and sketches merge, so daily
sketches can be stored and unioned into any longer period. Quantiles use
``percentile_approx`` (a mergeable quantile summary) whose answers are actual
input values with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import broadcast_if_small

# log2 of the HLL sketch's register count: relative standard error
# 1.04 / sqrt(2^16) = 0.4%, so a 5% error budget is about 12 standard errors.
SKETCH_LG_K = 16
# Accuracy of the quantile summaries: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated distinct values of ``c`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def daily_attendees(classified: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct employees with an attended record, per day."""
    return (
        classified.where(F.col("status").isin(*E.ATTENDED))
        .groupBy("att_date")
        .agg(distinct_estimate("employee_id", lg_k).alias("attendees_estimate"))
    )


def arrival_quantiles(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, p90 and p99 of minutes from shift start to clock-in, per shift and month."""
    s = broadcast_if_small(shifts.select("shift_id", "shift_name", "shift_start"))
    offset = E.whole_seconds(E.at_second_of_day("att_date", "shift_start"), "clock_in").cast("double") / F.lit(60.0)
    x = (
        classified.where(F.col("clock_in").isNotNull())
        .join(employees.select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .select("shift_name", E.month_start("att_date").alias("month"), offset.alias("_off"))
    )
    q = F.percentile_approx("_off", [0.5, 0.9, 0.99], accuracy)
    return x.groupBy("shift_name", "month").agg(q.alias("_q")).select(
        "shift_name", "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def device_people(punches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct people and exact punches per device and month."""
    return (
        punches.withColumn("month", E.month_start(F.to_date("punch_ts")))
        .groupBy("device_id", "month")
        .agg(
            distinct_estimate("employee_id", lg_k).alias("people_estimate"),
            F.count(F.lit(1)).alias("punches"),
        )
    )


def busiest_devices(punches: DataFrame, report_share: float = 0.0475) -> DataFrame:
    """Per month, devices taking at least ``report_share`` of the month's punches.

    One aggregation pass: each task combines its punches into a count per
    (month, device) before the shuffle, so a device taking a large share costs
    one row per task. The per-month totals come from the same small result.
    The threshold sits between the 4.5% floor and the 5% guarantee, and the
    counts are exact, so every device at 5% or more is reported and none
    under 4.5%. The month totals are summed from the per-device counts.
    """
    per_device = (
        punches.withColumn("month", E.month_start(F.to_date("punch_ts")))
        .groupBy("month", "device_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Month totals come from the small per-device result (a window over one
    # month's devices), so the punches are read once.
    total = F.sum("_n").over(Window.partitionBy("month"))
    return (
        per_device.withColumn("_total", total)
        .where(F.col("_n") >= F.col("_total") * F.lit(report_share))
        .select("month", "device_id", F.col("_n").cast("double").alias("punches_estimate"))
    )
