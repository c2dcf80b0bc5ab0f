"""What late records and corrections change in a month that was closed already."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.corrections import apply_corrections

FIGURES = ("paid_days", "work_minutes")


def _figures(records: DataFrame, state: str) -> DataFrame:
    """Paid days and work minutes of each record, in the columns of ``state``."""
    minutes = F.when(F.col("status").isin(*E.ATTENDED), E.whole_minutes("clock_in", "clock_out"))
    paid = F.when(F.col("status").isin(*E.DAILY_MINUTE_CODES), F.lit(1))
    return records.select("employee_id", paid.alias(f"paid_days_{state}"), minutes.alias(f"work_minutes_{state}"))


def changes_after_close(
    classified: DataFrame, corrections: DataFrame, employees: DataFrame, shifts: DataFrame, closed_at: datetime
) -> DataFrame:
    """Employees whose paid days or work minutes differ from those known at ``closed_at``.

    ``classified`` holds the month's records before corrections. Of each employee-day the
    load keeps the record that arrived first, so later arrivals never replace one that was
    known at the close, and leaving them out gives the records of that time.
    """
    closed = F.lit(str(closed_at)).cast("timestamp_ntz")
    now = apply_corrections(classified, corrections, employees, shifts).snapshot
    then = apply_corrections(
        classified.where(F.col("recorded_at") < closed), corrections.where(F.col("changed_at") < closed), employees, shifts
    ).snapshot
    both = _figures(then, "at_close").unionByName(_figures(now, "now"), allowMissingColumns=True)
    columns = [f"{figure}_{state}" for figure in FIGURES for state in ("at_close", "now")]
    sums = both.groupBy("employee_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    return sums.where(" OR ".join(f"{figure}_at_close <> {figure}_now" for figure in FIGURES))
