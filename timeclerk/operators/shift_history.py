"""Attendance judged by the shift an employee had on the day itself.

Shift assignments are periods that can overlap, repeat or leave gaps. An employee's
different periods are gathered into one short list, so the attendance table is joined to
one row per employee and no record is multiplied and reduced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.operators.attendance_rules import LoadResult, distinct_records, flag_records, kept_records, rejected_records
from timeclerk.operators.lookups import broadcast_if_small


def employee_periods(assignments: DataFrame) -> DataFrame:
    """One row per employee with ``periods``, the one to prefer first.

    Of several assignments for the same days the highest id counts; repeated ones are
    dropped before an employee's periods come together.
    """
    best = F.max(F.struct("assignment_id", "shift_id")).alias("best")
    periods = assignments.where(F.col("valid_from").isNotNull()).groupBy("employee_id", "valid_from", "valid_to").agg(best)
    period = F.struct("valid_from", "best.assignment_id", "best.shift_id", "valid_to")
    return periods.groupBy("employee_id").agg(F.sort_array(F.collect_list(period), asc=False).alias("periods"))


def with_shift_of_day(att: DataFrame, employees: DataFrame, shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """``att`` with ``shift_id`` and the bounds of the shift that applied on ``att_date``.

    The latest period that has begun and not ended applies, then the highest assignment
    id. Without one the employee's current shift does. If the shift so found is unknown,
    the bounds are NULL.
    """
    staff = (
        employees.select("employee_id", F.col("shift_id").alias("_current"))
        .join(employee_periods(assignments), "employee_id", "left")
        .withColumn("employee_known", F.lit(True))
    )
    day = F.col("att_date")
    applies = F.filter(
        "periods", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (p["valid_to"] >= day))
    )
    found = F.get(applies, F.lit(0))
    bounds = shifts.select("shift_id", "shift_start", "shift_end", "grace_minutes").withColumn("shift_known", F.lit(True))
    return (
        att.join(staff, "employee_id", "left")
        .withColumn("_found", found)
        .withColumn("shift_id", F.when(F.col("_found").isNotNull(), F.col("_found.shift_id")).otherwise(F.col("_current")))
        .drop("periods", "_found", "_current")
        .join(broadcast_if_small(bounds), "shift_id", "left")
        .withColumn("employee_known", F.coalesce("employee_known", F.lit(False)))
        .withColumn("shift_known", F.coalesce("shift_known", F.lit(False)))
    )


def flag_by_shift_history(att: DataFrame, employees: DataFrame, shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """As ``flag_attendance``, with the shift of each record's day."""
    return flag_records(with_shift_of_day(distinct_records(att), employees, shifts, assignments))


def load_by_shift_history(att: DataFrame, employees: DataFrame, shifts: DataFrame, assignments: DataFrame) -> LoadResult:
    """As ``load_attendance``, each record judged by the shift of its day, which
    kept records carry as ``shift_id``."""
    flagged = flag_by_shift_history(att, employees, shifts, assignments)
    return LoadResult(kept=kept_records(flagged, "shift_id"), rejected=rejected_records(flagged))
