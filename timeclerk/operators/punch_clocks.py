"""Clocks set right with badge punches: those of attendance records and those of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import broadcast_if_small
from timeclerk.operators.missing_days import punch_days

#: The middle value; of an even number of values the lower of the two in the middle.
LOWER_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)"


def fill_clocks(flagged: DataFrame, punches: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """``flag_attendance`` records with missing clocks taken from the punches of their work day.

    Only records with a status that means attendance, or with none yet, are filled: the
    clock-in with the first IN, then the clock-out with the last OUT. That one must follow
    the clock-in, and nobody may have come back after it. Supplied clocks never change.
    """
    days = punch_days(punches, employees, shifts).select("employee_id", "att_date", "first_in", "last_in", "last_out")
    attended = F.coalesce(F.col("_status").isin(*E.ATTENDED), F.lit(True))
    gone = (F.col("last_out") > F.col("clock_in")) & ~F.coalesce(F.col("last_in") > F.col("last_out"), F.lit(False))
    return (
        flagged.join(days, ["employee_id", "att_date"], "left")
        .withColumn("clock_in", F.coalesce("clock_in", F.when(attended, F.col("first_in"))))
        .withColumn("clock_out", F.coalesce("clock_out", F.when(attended & gone, F.col("last_out"))))
        .drop("first_in", "last_in", "last_out")
    )


def device_delays(punches: DataFrame) -> DataFrame:
    """Per device the median delay, in whole seconds, between a punch and its arrival.

    Each task counts the distinct delays of a device, so a busy gate is never held whole.
    """
    delays = punches.select("device_id", E.whole_seconds("punch_ts", "received_at").alias("delay"))
    return delays.groupBy("device_id").agg(F.expr(LOWER_MEDIAN).alias("delay"))


def clock_errors(delays: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Devices whose delay is further than the tolerance from the usual one, and by how
    much their punch times must move (``correction_seconds``)."""
    usual = delays.agg(F.expr(LOWER_MEDIAN)).scalar()
    errors = delays.select("device_id", (F.col("delay") - usual).cast("bigint").alias("correction_seconds"))
    return errors.where(F.abs("correction_seconds") > F.lit(tolerance_seconds))


def correct_punch_times(punches: DataFrame, errors: DataFrame) -> DataFrame:
    """Every punch with its time moved by the correction of its device, 0 for a right clock."""
    x = punches.join(broadcast_if_small(errors), "device_id", "left")
    x = x.withColumn("correction_seconds", F.coalesce("correction_seconds", F.lit(0).cast("bigint")))
    return x.withColumn("punch_ts", F.col("punch_ts") + F.make_dt_interval(secs=F.col("correction_seconds")))
