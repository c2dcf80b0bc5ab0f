"""Attendance records for days that only the badge readers know of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.ids import assign_consecutive_ids, next_id
from timeclerk.operators.lookups import employee_shifts
from timeclerk.sources.schemas import ATTENDANCE

#: A work day begins so long before its shift, so early arrivals count for it and what
#: a night shift does after midnight stays on the day on which it began.
HOURS_BEFORE_SHIFT = 6


def punch_days(punches: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """First IN, last IN and last OUT per employee and work day, with the shift's bounds.

    Punches of employees without a known shift have no work day. Copies of a punch
    don't matter.
    """
    staff = employee_shifts(employees, shifts).where("shift_known").select("employee_id", "shift_start", "shift_end", "grace_minutes")
    begins = F.col("shift_start") - F.lit(HOURS_BEFORE_SHIFT * 3600)
    day = F.to_date(F.col("punch_ts") - F.make_dt_interval(secs=begins))
    at = {code: F.when(F.col("direction") == code, F.col("punch_ts")) for code in ("IN", "OUT")}
    return (
        punches.join(staff, "employee_id")
        .withColumn("att_date", day)
        .groupBy("employee_id", "att_date", "shift_start", "shift_end", "grace_minutes")
        .agg(F.min(at["IN"]).alias("first_in"), F.max(at["IN"]).alias("last_in"), F.max(at["OUT"]).alias("last_out"))
    )


def missing_days(punches: DataFrame, recorded: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Clocks and status of each work day with an arrival that ``recorded`` lacks.

    The clocks are the first IN and the last OUT after it, or the shift end on the same
    date.
    """
    days = punch_days(punches, employees, shifts).where(F.col("first_in").isNotNull())
    new = days.join(recorded.select("employee_id", "att_date"), ["employee_id", "att_date"], "left_anti")
    late = F.col("first_in") > E.shift_deadline("att_date", "shift_start", "grace_minutes")
    left = F.when(F.col("last_out") > F.col("first_in"), F.col("last_out"))
    return new.select(
        "employee_id",
        "att_date",
        F.col("first_in").alias("clock_in"),
        F.coalesce(left, E.at_second_of_day("att_date", "shift_end")).alias("clock_out"),
        F.when(late, F.lit("L")).otherwise(F.lit("P")).alias("status"),
    )


def numbered_records(days: DataFrame, recorded: DataFrame) -> DataFrame:
    """``missing_days`` as attendance records.

    Ids continue after the largest of ``recorded``, in order of date and employee.
    """
    numbered = assign_consecutive_ids(days, "attendance_id", next_id(recorded, "attendance_id"), "att_date", ["employee_id"])
    return numbered.select(
        *[(F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ATTENDANCE.fields]
    )


def missing_day_records(punches: DataFrame, recorded: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """A classified and numbered record for each of the ``missing_days``."""
    return numbered_records(missing_days(punches, recorded, employees, shifts), recorded)
