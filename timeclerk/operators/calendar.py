"""Calendars and the expected attendance roster.

Calendars are generated with ``sequence`` + ``explode`` (no recursion), so a
date range of any length is one projection. The roster is generated per
employee row, which keeps it a narrow map over the employees table rather than
a join: its size is exactly employees x working days, with no exchange.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.operators.lookups import broadcast_if_small


def calendar_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per date from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def is_weekday(day: str | F.Column) -> F.Column:
    """Monday to Friday (``dayofweek`` gives 1 for Sunday and 7 for Saturday)."""
    return ~F.dayofweek(day).isin(1, 7)


def _holiday_dates(holidays: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(holidays.select(F.col("holiday_date").alias(name)).where(F.col(name).isNotNull()))


def drop_holidays(df: DataFrame, holidays: DataFrame, day_col: str) -> DataFrame:
    """Rows of ``df`` whose ``day_col`` is not a company holiday."""
    return df.join(_holiday_dates(holidays, day_col), day_col, "left_anti")


def business_days(spark: SparkSession, holidays: DataFrame, start: date, end: date) -> DataFrame:
    """Weekdays from ``start`` to ``end`` that are not holidays (column ``day``)."""
    days = calendar_days(spark, start, end).where(is_weekday("day"))
    return drop_holidays(days, holidays, "day")


def working_day_index(spark: SparkSession, holidays: DataFrame, start: date, end: date) -> DataFrame:
    """Business days numbered 1, 2, ... in date order (``day``, ``day_index``).

    The calendar is small (bounded by the days in the range), so it is numbered
    in one task and broadcast where it is joined.
    """
    days = business_days(spark, holidays, start, end)
    return days.withColumn("day_index", F.row_number().over(Window.orderBy("day")))


def expected_roster(
    employees: DataFrame, shifts: DataFrame, holidays: DataFrame, start: date, end: date, also: tuple[str, ...] = ()
) -> DataFrame:
    """One row per employee with a known shift and per working day in the range.

    Columns: employee_id, att_date, shift_id, shift_start, shift_end,
    grace_minutes, and the employee columns named in ``also``. Employee status
    and hire date do not filter.
    """
    if start > end:
        raise ValueError(f"roster start {start} is after its end {end}")
    s = broadcast_if_small(shifts.select("shift_id", "shift_start", "shift_end", "grace_minutes"))
    es = employees.select("employee_id", "shift_id", *also).join(s, "shift_id")
    days = es.withColumn("att_date", F.explode(F.sequence(F.lit(start), F.lit(end)))).where(
        is_weekday("att_date")
    )
    return drop_holidays(days, holidays, "att_date").select(
        "employee_id", "att_date", "shift_id", "shift_start", "shift_end", "grace_minutes", *also
    )
