"""Report jobs over one data folder: monthly summaries, lateness, presence, hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timeclerk.functions.expressions import month_bounds
from timeclerk.operators.calendar import expected_roster
from timeclerk.operators import metrics as M
from timeclerk.operators import reports as R
from timeclerk.plans.inputs import Inputs

# The month, day and ranges the reports run for unless told otherwise.
YEAR, MONTH = 2025, 7
ABSENCE_DAY = date(2025, 7, 15)
RECORDED_DAYS_MONTH = (2025, 8)
HOURS_RANGE = (date(2025, 7, 1), date(2025, 9, 30))


def monthly_summary(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.monthly_summary(t.classified, t["employees"], t["departments"], t["job_roles"], year, month)


def late_arrivals(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.late_arrivals(t.classified, t["employees"], t["shifts"], year, month)


def absentees_on_date(spark: SparkSession, data_dir: str, day: date = ABSENCE_DAY) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.absentees_on_date(t.classified_between(day, day), t["employees"], t["departments"], t["job_roles"], day)


def monthly_work_hours_top(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.monthly_work_hours_top(t.classified, t["employees"], year, month)


def department_kpis(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.department_kpis(t.classified, t["employees"], t["departments"], year, month)


def role_presence_kpis(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.role_presence_kpis(t.classified, t["employees"], t["job_roles"], year, month)


def low_presence(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.low_presence(t.classified, t["employees"], year, month)


def attendance_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.attendance_month_view(t.classified, t["employees"])


def attendance_month_slice(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.attendance_month_slice(t.classified, t["employees"], year, month)


def recorded_days_summary(
    spark: SparkSession, data_dir: str, year: int = RECORDED_DAYS_MONTH[0], month: int = RECORDED_DAYS_MONTH[1]
) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.recorded_days_summary(t.classified, t["employees"], year, month)


def daily_department_presence(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.daily_department_presence(t.classified, t["employees"], t["departments"], year, month)


def late_arrivals_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.late_arrivals_by_department(t.classified, t["employees"], t["shifts"], t["departments"])


def shift_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.shift_lateness_profile(t.classified, t["employees"], t["shifts"])


def department_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.department_month_hours(t.classified, t["employees"], t["departments"])


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return R.headcount_by_department(t["employees"], t["departments"])


def monthly_work_minutes(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    t = Inputs(spark, data_dir)
    return M.monthly_work_minutes(t["employees"], t.classified, year, month)


def range_work_hours(
    spark: SparkSession, data_dir: str, start: date = HOURS_RANGE[0], end: date = HOURS_RANGE[1]
) -> DataFrame:
    t = Inputs(spark, data_dir)
    return M.range_work_hours(t["employees"], t.classified, start, end)


def attendance_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return M.with_total_hours(t.classified)


def shift_coverage(spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Rostered versus attended employees per shift and working day of a month."""
    t = Inputs(spark, data_dir)
    first, nxt = month_bounds(year, month)
    last = date.fromordinal(nxt.toordinal() - 1)
    roster = expected_roster(t["employees"], t["shifts"], t["holidays"], first, last, also=("hire_date", "status"))
    return R.shift_coverage(t.classified_between(first, last), roster, t["shifts"])


def overtime_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes worked beyond the scheduled shift length, per employee and month."""
    t = Inputs(spark, data_dir)
    return R.overtime_by_employee(t.classified, t["employees"], t["shifts"])
