"""Work-time metrics over classified attendance.

Minutes are whole minutes from clock-in to clock-out, truncated toward zero
per record before any sum, and NULL when either clock is NULL. Sums are taken
per employee before joining back to the employee list, so the join carries
one row per employee instead of one per record.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E


def record_minutes(df: DataFrame, name: str = "minutes") -> DataFrame:
    return df.withColumn(name, E.whole_minutes("clock_in", "clock_out"))


def daily_work_minutes(pairs: DataFrame, classified: DataFrame) -> DataFrame:
    """Work minutes for each requested (employee_id, att_date) pair.

    Counts records with status P, L, WFH or LEAVE; 0 when there is no record,
    the status is A or another code, or a clock is NULL.
    """
    rec = classified.where(F.col("status").isin(*E.DAILY_MINUTE_CODES)).select(
        "employee_id", "att_date", E.whole_minutes("clock_in", "clock_out").alias("_m")
    )
    return (
        pairs.select("employee_id", "att_date")
        .join(rec, ["employee_id", "att_date"], "left")
        .select("employee_id", "att_date", F.coalesce("_m", F.lit(0)).cast("bigint").alias("work_minutes"))
    )


def attended_minutes_between(classified: DataFrame, start: date, end_exclusive: date) -> DataFrame:
    """Per employee: summed minutes of attended records in [start, end)."""
    return (
        E.prune_months(classified, start, end_exclusive)
        .where(E.in_half_open("att_date", start, end_exclusive))
        .where(F.col("status").isin(*E.ATTENDED))
        .groupBy("employee_id")
        .agg(F.sum(E.whole_minutes("clock_in", "clock_out")).alias("_mins"))
    )


def monthly_work_minutes(employees: DataFrame, classified: DataFrame, year: int, month: int) -> DataFrame:
    """Per employee: minutes over attended records of the month (0 if none)."""
    first, nxt = E.month_bounds(year, month)
    sums = attended_minutes_between(classified, first, nxt)
    return (
        employees.select("employee_id")
        .join(sums, "employee_id", "left")
        .select("employee_id", F.coalesce("_mins", F.lit(0)).cast("bigint").alias("work_minutes"))
    )


def range_work_hours(employees: DataFrame, classified: DataFrame, start: date, end: date) -> DataFrame:
    """Per employee: attended minutes from ``start`` to ``end`` inclusive, in
    hours rounded half away from zero to 2 decimals (0.00 if none)."""
    sums = attended_minutes_between(classified, start, end + timedelta(days=1))
    return (
        employees.select("employee_id")
        .join(sums, "employee_id", "left")
        .select("employee_id", E.round_ratio(F.coalesce("_mins", F.lit(0)), F.lit(60)).alias("work_hours"))
    )


def with_total_hours(classified: DataFrame) -> DataFrame:
    """Each record with ``total_hours``: its minutes / 60 rounded to 2 decimals
    when attended with both clocks, else 0.00 (``decimal(5,2)``)."""
    m = E.whole_minutes("clock_in", "clock_out")
    hours = F.when(F.col("status").isin(*E.ATTENDED) & m.isNotNull(), E.round_ratio(m, F.lit(60), precision=5))
    return classified.select(
        "attendance_id",
        "employee_id",
        "att_date",
        "status",
        F.coalesce(hours, F.lit(0).cast("decimal(5,2)")).cast("decimal(5,2)").alias("total_hours"),
    )
