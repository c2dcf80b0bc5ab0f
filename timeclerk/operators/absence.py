"""Expected-versus-recorded attendance: no-shows, inferred absences, streaks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.calendar import business_days, expected_roster, working_day_index
from timeclerk.operators.ids import assign_consecutive_ids, next_id
from timeclerk.operators.lookups import broadcast_if_small
from timeclerk.operators.tables import rows_to_insert
from timeclerk.sources.schemas import ATTENDANCE, ATTENDANCE_COLUMNS


def no_show_days(roster: DataFrame, classified: DataFrame, employees: DataFrame) -> DataFrame:
    """Roster days on which the employee has no record at all (any status counts)."""
    missing = roster.select("employee_id", "att_date").join(
        classified.select("employee_id", "att_date"), ["employee_id", "att_date"], "left_anti"
    )
    return missing.join(employees.select("employee_id", "department_id"), "employee_id").select(
        "employee_id", "att_date", "department_id"
    )


def monthly_summary_with_no_shows(
    spark: SparkSession,
    classified: DataFrame,
    employees: DataFrame,
    shifts: DataFrame,
    holidays: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """Monthly status counts where roster days without a record count as absences."""
    first, nxt = E.month_bounds(year, month)
    last = date.fromordinal(nxt.toordinal() - 1)
    roster = expected_roster(employees, shifts, holidays, first, last)
    recs = (
        E.prune_months(classified, first, nxt)
        .where(E.in_month("att_date", year, month))
        .select("employee_id", "att_date", "status", F.lit(True).alias("_rec"))
    )
    # One full join of roster days and the month's records serves both the
    # status counts (rows with a record) and the no-shows (roster rows
    # without one), so the records are read once.
    both = roster.select("employee_id", "att_date", F.lit(True).alias("_exp")).join(
        recs, ["employee_id", "att_date"], "full"
    )
    names = [("P", "days_present"), ("L", "days_late"), ("WFH", "days_wfh"), ("LEAVE", "days_leave"), ("A", "days_absent")]
    per = both.groupBy("employee_id").agg(
        *[F.count_if(F.col("_rec").isNotNull() & (F.col("status") == code)).alias(name) for code, name in names],
        F.count_if(F.col("_exp").isNotNull() & F.col("_rec").isNull()).alias("no_show_days"),
    )
    s = broadcast_if_small(shifts.select("shift_id"))
    people = employees.select("employee_id", "shift_id").join(s, "shift_id").select("employee_id")
    expected_all = business_day_count(spark, holidays, first, last)
    cols = [name for _, name in names] + ["no_show_days"]
    x = people.join(per, "employee_id", "left").select(
        "employee_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    return x.select(
        "employee_id",
        *cols[:5],
        "no_show_days",
        (F.col("days_absent") + F.col("no_show_days")).alias("absent_total"),
        F.lit(expected_all).cast("bigint").alias("expected_days"),
    )


def business_day_count(spark: SparkSession, holidays: DataFrame, start: date, end: date) -> int:
    return business_days(spark, holidays, start, end).count()


def no_show_records(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, holidays: DataFrame, year: int, month: int
) -> DataFrame:
    """An inferred ``A`` record for every roster day of the month without one.

    Ids continue consecutively after the largest in ``classified``, in
    (att_date, employee_id) order.
    """
    first, nxt = E.month_bounds(year, month)
    roster = expected_roster(employees, shifts, holidays, first, nxt - timedelta(days=1))
    recorded = E.prune_months(classified, first, nxt).where(E.in_month("att_date", year, month))
    missing = roster.select("employee_id", "att_date").join(
        recorded.select("employee_id", "att_date"), ["employee_id", "att_date"], "left_anti"
    )
    new = assign_consecutive_ids(missing, "attendance_id", next_id(classified, "attendance_id"), "att_date", ["employee_id"])
    return rows_to_insert(ATTENDANCE, new.withColumn("status", F.lit("A")), "attendance")


def record_no_shows(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, holidays: DataFrame, year: int, month: int
) -> DataFrame:
    """Classified attendance plus the month's ``no_show_records``."""
    new = no_show_records(classified, employees, shifts, holidays, year, month)
    return classified.select(*ATTENDANCE_COLUMNS).unionByName(new)


def longest_status_runs(
    spark: SparkSession, classified: DataFrame, holidays: DataFrame, status: str, start: date, end: date
) -> DataFrame:
    """Each employee's longest run of consecutive working days with ``status``.

    Working days are numbered once (a small, broadcast calendar); a run is a
    stretch where ``day_index - row_number`` is constant. The per-employee
    window is bounded by the working days in the range, because the load keeps
    one record per employee and day. Weekends and holidays neither break nor
    extend a run; records on them are ignored.
    """
    days = broadcast_if_small(working_day_index(spark, holidays, start, end))
    hits = (
        classified.where(F.col("status") == status)
        .select("employee_id", F.col("att_date").alias("day"))
        .join(days, "day")
        .dropDuplicates(["employee_id", "day"])
    )
    w = Window.partitionBy("employee_id").orderBy("day_index")
    runs = (
        hits.withColumn("_island", F.col("day_index") - F.row_number().over(w))
        .groupBy("employee_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    )
    best = runs.groupBy("employee_id").agg(F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_b")
    )
    return best.select(
        "employee_id",
        (-F.col("_b.neg_len")).cast("int").alias("longest_streak"),
        F.col("_b.start").alias("streak_start"),
    )


def leave_against_requests(classified: DataFrame, requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Every employee-day with recorded leave or an approved request.

    ``approved_at`` is the first approval for the day, of employees in ``employees`` only.
    ``planned`` tells whether it came before the day began.
    """
    approved = (
        requests.where(F.col("approved_at").isNotNull())
        .join(employees.select("employee_id"), "employee_id", "left_semi")
        .groupBy("employee_id", F.col("date").alias("att_date"))
        .agg(F.min("approved_at").alias("approved_at"))
    )
    x = classified.select("employee_id", "att_date", "status").join(approved, ["employee_id", "att_date"], "full")
    before = F.col("approved_at") < F.col("att_date").cast("timestamp_ntz")
    return x.where((F.col("status") == "LEAVE") | F.col("approved_at").isNotNull()).withColumn(
        "planned", F.coalesce(before, F.lit(False))
    )
