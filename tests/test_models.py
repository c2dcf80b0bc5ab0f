"""Model jobs: held-out accuracy, score ranges, and anomalies on built rows."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from timeclerk.operators import models as ML
from timeclerk.plans.inputs import Inputs
from timeclerk.sources import schemas as S


def test_late_forecast_beats_naive_on_held_out_weeks(spark):
    t = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    cutoff = date(2025, 11, 28)
    fc = ML.late_forecast(spark, t.classified, t["employees"], t["shifts"], t["holidays"], cutoff=cutoff)
    clocked = t.classified.where(F.col("clock_in").isNotNull()).join(
        t["employees"].select("employee_id", "shift_id"), "employee_id"
    )
    actual = clocked.groupBy("shift_id", F.col("att_date").alias("day")).agg(
        F.count_if(F.col("status") == "L").alias("late")
    )
    naive = (
        clocked.where((F.col("att_date") <= F.lit(cutoff)) & (F.col("att_date") > F.lit(cutoff - timedelta(weeks=12))))
        .groupBy("shift_id", "att_date")
        .agg(F.count_if(F.col("status") == "L").alias("l"))
        .groupBy("shift_id")
        .agg(F.avg("l").alias("naive"))
    )
    r = (
        fc.join(actual, ["shift_id", "day"])
        .join(naive, "shift_id")
        .agg(
            F.avg(F.abs(F.col("expected_late") - F.col("late"))).alias("mae"),
            F.avg(F.abs(F.col("naive") - F.col("late"))).alias("naive_mae"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    assert r.n > 50
    assert r.mae < r.naive_mae


def test_absence_risk_scores_every_active_employee(spark, data_dir):
    t = Inputs(spark, data_dir)
    out = ML.absence_risk(spark, t.classified, t["employees"]).collect()
    active = t["employees"].where(F.lower(F.trim("status")) == "active").count()
    assert len(out) == active
    assert all(0.0 <= r.risk_score <= 1.0 for r in out)
    last = t["attendance"].agg(F.max("att_date")).first()[0]
    assert {r.week_start for r in out} == {last + timedelta(days=7 - last.weekday())}
    assert out[0].holdout_auc > 0.45
    assert [r.risk_score for r in out] == sorted((r.risk_score for r in out), reverse=True)


def test_anomaly_flags_on_built_rows(spark):
    # Two made-up employees on the same 09:00 shift.
    shifts = spark.createDataFrame([(1, "Day", 32400, 61200, 5)], S.SHIFTS)
    employees = spark.createDataFrame(
        [
            (i, "Test", f"Person{i}", f"t{i}@example.com", f"000{i}", 1, 1, 1, date(2024, 1, 1), Decimal("1.00"), "Active")
            for i in (1, 2)
        ],
        S.EMPLOYEES,
    )
    rows, punches = [], []
    offsets = [0, 1, 2, 1, 0, 1, 2, 1, 0, 90]
    for k, off in enumerate(offsets):
        day = date(2025, 3, 3) + timedelta(days=k)
        cin = datetime(day.year, day.month, day.day, 9, 0) + timedelta(minutes=off)
        rows.append((k + 1, 1, day, cin, cin + timedelta(hours=8), "P", None, cin))
        punches.append((k + 1, 1, "door", cin, "IN", cin))
        rows.append((100 + k, 2, day, cin, cin + timedelta(hours=8), "P", None, cin))
    att = spark.createDataFrame(rows, S.ATTENDANCE)
    pun = spark.createDataFrame(punches, S.CLOCK_PUNCHES)
    out = {r.attendance_id: r for r in ML.arrival_anomalies(att, employees, shifts, pun).collect()}
    assert out[10].flag == "unusual_time"
    assert out[1].typical_offset == 1.0
    assert all(out[k].flag == "ok" for k in range(1, 10))
    assert all(out[100 + k].flag in ("no_badge", "unusual_time") for k in range(10))
