"""Attendance jobs: load, classification rules, backfills, roster and record lists.

Jobs that publish data write to a new folder under the shared work folder
(``spark.checkpoint.dir``), never over the table they read, and return the
written table read back.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators import absence as A
from timeclerk.operators import attendance_rules as T
from timeclerk.operators import calendar as C
from timeclerk.operators import metrics as M
from timeclerk.operators import missing_days as D
from timeclerk.operators import punch_clocks as K
from timeclerk.operators import shift_history as H
from timeclerk.operators.integrity import duplicate_employee_days as find_duplicate_days
from timeclerk.operators.lookups import broadcast_if_small
from timeclerk.operators.sampling import bernoulli_sample
from timeclerk.plans.inputs import Inputs
from timeclerk.plans.reporting import MONTH, YEAR
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS
from timeclerk.sources.storage import new_run_dir, publish_manifest, write_new
from timeclerk.sources.tables import read_published, read_table, read_written, table_path

MONTH_START, MONTH_END = date(2025, 7, 1), date(2025, 7, 31)
OVERRIDE_RANGE = (date(2025, 12, 22), date(2025, 12, 23), "WFH")
STREAK_YEAR = 2025
AUDIT_FRACTION, AUDIT_SEED = 0.01, 20250701


def write_attendance(df: DataFrame, folder: str) -> str:
    """Write attendance partitioned by month, each month's files clustered by
    employee and date so employee lookups skip most row groups. Columns beyond
    those of the schema are kept."""
    more = [c for c in df.columns if c not in ATTENDANCE_COLUMNS and c != "att_month"]
    return write_new(
        df.select(*ATTENDANCE_COLUMNS, *more).withColumn("att_month", E.month_start("att_date")),
        table_path(folder, "attendance"),
        partition_by=["att_month"],
        cluster_by=["att_month", "employee_id", "att_date"],
    )


def publish_attendance(spark: SparkSession, df: DataFrame, job: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write ``df`` (and any quarantine frames) as a new snapshot; return its folder."""
    run = new_run_dir(spark, job)
    paths = {"attendance": write_attendance(df, run)}
    for name, frame in (extra or {}).items():
        paths[name] = write_new(frame, f"{run}/quarantine/{name}.parquet")
    publish_manifest(spark, run, paths)
    return run


def publish_ingest(spark: SparkSession, data_dir: str) -> str:
    """Run the attendance load and publish it; return the snapshot folder.

    The flagged records are persisted so the kept table and the quarantine
    are written from one pass over the raw records (a lost executor's blocks
    are recomputed from the scan).
    """
    t = Inputs(spark, data_dir)
    flagged = T.flag_attendance(t["attendance"], t["employees"], t["shifts"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return publish_attendance(
            spark, T.kept_records(flagged), "ingest_attendance", {"attendance": T.rejected_records(flagged)}
        )
    finally:
        flagged.unpersist()


def ingest_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw attendance: validate, keep one record per employee-day, infer
    statuses and clock-outs, write by month and quarantine the rest."""
    return read_table(spark, publish_ingest(spark, data_dir), "attendance")


def classify_by_shift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance load with every record judged by the shift its employee had on
    that day, published as a snapshot of its own for payroll and reviews."""
    t = Inputs(spark, data_dir)
    flagged = H.flag_by_shift_history(t["attendance"], t["employees"], t["shifts"], t["shift_assignments"])
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, rejected = T.kept_records(flagged, "shift_id"), T.rejected_records(flagged)
        run = publish_attendance(spark, kept, "classify_by_shift_history", {"attendance": rejected})
    finally:
        flagged.unpersist()
    return read_written(spark, table_path(run, "attendance"), [*ATTENDANCE_COLUMNS, "shift_id"])


def fill_clocks_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance load with missing clocks taken from badge punches before any shift
    default applies, published as a snapshot of its own."""
    t = Inputs(spark, data_dir)
    kept = T.flag_attendance(t["attendance"], t["employees"], t["shifts"]).where("_kept")
    filled = K.fill_clocks(kept, t.punches_with_copies, t["employees"], t["shifts"])
    return read_table(spark, publish_attendance(spark, T.kept_records(filled), "fill_clocks_from_punches"), "attendance")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    x = T.classify_status(t["attendance"], t["employees"], t["shifts"])
    return x.select("attendance_id", "employee_id", "att_date", "clock_in", "status")


def default_clock_out(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    x = T.fill_clock_out(T.classify_status(t["attendance"], t["employees"], t["shifts"]))
    return x.select("attendance_id", "status", "clock_out")


def _snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    return read_table(spark, publish_attendance(spark, df, job), "attendance")


def recompute_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = T.recompute_status(t.classified, t["employees"], t["shifts"])
    return _snapshot(spark, df, "recompute_status_backfill")


def recompute_status_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = T.recompute_status(t.classified, t["employees"], t["shifts"], preserve=("WFH", "LEAVE"))
    return _snapshot(spark, df, "recompute_status_preserving")


def override_status_range(
    spark: SparkSession,
    data_dir: str,
    start: date = OVERRIDE_RANGE[0],
    end: date = OVERRIDE_RANGE[1],
    status: str = OVERRIDE_RANGE[2],
) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = T.override_status(t.classified, t["employees"], t["shifts"], start, end, status)
    return _snapshot(spark, df, "override_status_range")


def record_no_shows(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Append an inferred absence for every roster day without a record.

    The rows go into the month's folder of the published attendance: that of the
    session's snapshot, or of a new load where none is set. Nothing else is
    rewritten, and a second run finds no day left to add.
    """
    t = Inputs(spark, data_dir)
    folder = t.attendance_snapshot or publish_ingest(spark, data_dir)
    published = read_published(spark, folder, "attendance", "att_month")
    new = A.no_show_records(published, t["employees"], t["shifts"], t["holidays"], year, month)
    new.withColumn("att_month", E.month_start("att_date")).write.mode("append").partitionBy("att_month").parquet(
        table_path(folder, "attendance")
    )
    return read_table(spark, folder, "attendance")


def import_missing_days_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a record for every day on which someone badged in but has none.

    The new records are written to a folder of their own and then appended to the
    published attendance (the session's snapshot, or a new load where none is set), so
    stored records are never rewritten. A second run on the same table adds none.
    """
    t = Inputs(spark, data_dir)
    folder = t.attendance_snapshot or publish_ingest(spark, data_dir)
    recorded = read_published(spark, folder, "attendance", "att_month")
    run = new_run_dir(spark, "import_missing_days_from_punches")
    # Numbering reads the days more than once, so they are found and stored first.
    days = D.missing_days(t.punches_with_copies, recorded, t["employees"], t["shifts"])
    days = spark.read.schema(days.schema).parquet(write_new(days, f"{run}/days"))
    write_new(D.numbered_records(days, recorded), table_path(run, "attendance"))
    added = read_table(spark, run, "attendance")
    added.withColumn("att_month", E.month_start("att_date")).write.mode("append").partitionBy("att_month").parquet(
        table_path(folder, "attendance")
    )
    return added


def business_days(spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = MONTH_END) -> DataFrame:
    t = Inputs(spark, data_dir)
    return C.business_days(spark, t["holidays"], start, end)


def expected_roster(spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = MONTH_END) -> DataFrame:
    t = Inputs(spark, data_dir)
    return C.expected_roster(t["employees"], t["shifts"], t["holidays"], start, end)


def daily_work_minutes(spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = MONTH_END) -> DataFrame:
    t = Inputs(spark, data_dir)
    pairs = C.expected_roster(t["employees"], t["shifts"], t["holidays"], start, end)
    return M.daily_work_minutes(pairs, t.classified_between(start, end))


def no_show_days(spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = MONTH_END) -> DataFrame:
    t = Inputs(spark, data_dir)
    roster = C.expected_roster(t["employees"], t["shifts"], t["holidays"], start, end)
    return A.no_show_days(roster, t.classified_between(start, end), t["employees"])


def monthly_summary_with_no_shows(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return A.monthly_summary_with_no_shows(
        spark, t.classified, t["employees"], t["shifts"], t["holidays"], year, month
    )


def leave_against_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded leave and approved days off side by side: what was planned, what was not,
    and which approved days were recorded as something else."""
    t = Inputs(spark, data_dir)
    return A.leave_against_requests(t.classified, t["leave_requests"], t["employees"])


def weekend_holiday_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified records dated on a weekend or a company holiday."""
    t = Inputs(spark, data_dir)
    hol = broadcast_if_small(t["holidays"].select(F.col("holiday_date").alias("att_date")).distinct())
    x = t.classified.join(hol.withColumn("_holiday", F.lit(True)), "att_date", "left")
    x = x.where(F.col("_holiday").isNotNull() | ~C.is_weekday("att_date"))
    return x.select(
        "attendance_id",
        "employee_id",
        "att_date",
        "status",
        F.when(F.col("_holiday").isNotNull(), F.lit("holiday")).otherwise(F.lit("weekend")).alias("reason"),
    )


def negative_work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified records whose clock-out precedes the clock-in."""
    t = Inputs(spark, data_dir)
    x = t.classified.withColumn("work_minutes", E.whole_minutes("clock_in", "clock_out"))
    return x.where(F.col("work_minutes") < 0).select(
        "attendance_id", "employee_id", "att_date", "status", "work_minutes"
    )


def records_before_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified records dated before the employee's hire date."""
    t = Inputs(spark, data_dir)
    x = t.classified.join(t["employees"].select("employee_id", "hire_date"), "employee_id")
    return x.where(F.col("att_date") < F.col("hire_date")).select(
        "attendance_id", "employee_id", "att_date", "hire_date", "status"
    )


def employee_month_records(
    spark: SparkSession, data_dir: str, employee_id: int | None = None, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """One employee's classified records of a month, with minutes.

    Defaults to the employee with the smallest id. Reads only what the lookup
    needs: from a published snapshot, the month's folder, whose files are
    clustered by employee so Parquet statistics skip the rest; otherwise the
    raw records of that employee and month, loaded on their own (each
    employee-day is decided within itself, so this gives the same records).
    """
    t = Inputs(spark, data_dir)
    emp = t["employees"]
    if employee_id is None:
        employee_id = emp.agg(F.min("employee_id")).first()[0]
    first, nxt = E.month_bounds(year, month)
    one = F.col("employee_id") == F.lit(employee_id)
    if t.uses_snapshot:
        kept = E.prune_months(t.classified, first, nxt).where(one & E.in_month("att_date", year, month))
    else:
        raw = t["attendance"].where(one & E.in_month("att_date", year, month))
        kept = T.load_attendance(raw, emp.where(one), t["shifts"]).kept
    return kept.select(
        "att_date", "status", "clock_in", "clock_out", E.whole_minutes("clock_in", "clock_out").alias("work_minutes")
    ).orderBy("att_date")


def _streaks(spark: SparkSession, data_dir: str, status: str, year: int) -> DataFrame:
    t = Inputs(spark, data_dir)
    first, last = date(year, 1, 1), date(year, 12, 31)
    return A.longest_status_runs(spark, t.classified_between(first, last), t["holidays"], status, first, last)


def late_streaks(spark: SparkSession, data_dir: str, year: int = STREAK_YEAR) -> DataFrame:
    return _streaks(spark, data_dir, "L", year)


def absence_streaks(spark: SparkSession, data_dir: str, year: int = STREAK_YEAR) -> DataFrame:
    return _streaks(spark, data_dir, "A", year)


def audit_sample_records(
    spark: SparkSession, data_dir: str, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED
) -> DataFrame:
    """A repeatable ~1% sample of classified records for manual audit."""
    t = Inputs(spark, data_dir)
    return bernoulli_sample(t.classified.select(*ATTENDANCE_COLUMNS), "attendance_id", fraction, seed)


def duplicate_employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_duplicate_days(Inputs(spark, data_dir)["attendance"])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of the attendance and punch loads, by table and reason."""
    t = Inputs(spark, data_dir)
    att = t.attendance_load.rejected.select(F.lit("attendance").alias("table_name"), F.explode("reasons").alias("reason"))
    pun = t.punch_load.rejected.select(F.lit("clock_punches").alias("table_name"), F.explode("reasons").alias("reason"))
    return att.unionByName(pun).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
