"""Properties that must hold on any input: partitioning, idempotence, totals."""

from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators import attendance_rules as T
from timeclerk.operators import metrics as M
from timeclerk.operators import reports as R
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_ignores_input_partitioning(spark, data_dir):
    t = Inputs(spark, data_dir)
    att, emp, sh = t["attendance"], t["employees"], t["shifts"]
    a = T.load_attendance(att.repartition(7), emp, sh)
    b = T.load_attendance(att.repartition(3, "att_date").sortWithinPartitions(F.desc("recorded_at")), emp.coalesce(1), sh)
    assert _rows(a.kept) == _rows(b.kept)
    assert _rows(a.rejected) == _rows(b.rejected)


def test_load_is_idempotent(spark, data_dir):
    t = Inputs(spark, data_dir)
    once = t.classified
    again = T.load_attendance(once, t["employees"], t["shifts"])
    assert _rows(again.kept) == _rows(once)
    assert again.rejected.count() == 0


def test_summary_counts_add_up_to_the_months_records(spark, data_dir):
    t = Inputs(spark, data_dir)
    s = R.monthly_summary(t.classified, t["employees"], t["departments"], t["job_roles"], 2025, 7)
    total = s.agg(
        F.sum(F.col("days_present") + F.col("days_late") + F.col("days_wfh") + F.col("days_leave") + F.col("days_absent"))
    ).first()[0]
    known = (
        t["employees"].join(t["departments"].select("department_id"), "department_id")
        .join(t["job_roles"].select("role_id"), "role_id")
        .select("employee_id")
    )
    month = t.classified.where(E.in_month("att_date", 2025, 7)).join(known, "employee_id")
    assert total == month.where(F.col("status").isin(*E.ATTENDANCE_CODES)).count()


def test_monthly_minutes_equal_sum_of_attended_daily_minutes(spark, data_dir):
    t = Inputs(spark, data_dir)
    c = t.classified.select(*ATTENDANCE_COLUMNS)
    month = c.where(E.in_month("att_date", 2025, 7))
    attended_days = month.where(F.col("status").isin(*E.ATTENDED)).select("employee_id", "att_date")
    daily = M.daily_work_minutes(attended_days, c).groupBy("employee_id").agg(F.sum("work_minutes").alias("m"))
    monthly = M.monthly_work_minutes(t["employees"], c, 2025, 7).where(F.col("work_minutes") != 0)
    got = {r.employee_id: r.work_minutes for r in monthly.collect()}
    want = {r.employee_id: r.m for r in daily.collect() if r.m != 0}
    assert got == want
