"""Write jobs: layout, snapshots, resumability and repeatable sampling."""

import os

import pytest

from timeclerk.operators import attendance_rules as T
from timeclerk.plans import attendance as AT
from timeclerk.plans import reporting as RP
from timeclerk.plans.inputs import ATTENDANCE_SNAPSHOT_SETTING, Inputs
from timeclerk.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_writes_month_partitions_and_quarantine(spark, data_dir):
    out = AT.ingest_attendance(spark, data_dir)
    files = out.inputFiles()
    assert files and all("att_month=" in f for f in files)
    run = files[0].split("/attendance.parquet/")[0].replace("file:", "")
    assert run.startswith("/")
    assert os.path.isdir(os.path.join(run, "quarantine", "attendance.parquet"))
    assert os.path.isdir(os.path.join(run, "_manifest"))
    assert out.count() == Inputs(spark, data_dir).classified.count()


def _scans(df, column):
    """Plan lines of the file scans that name ``column``, with all their filters."""
    setting = "spark.sql.maxMetadataStringLength"
    before = df.sparkSession.conf.get(setting)
    df.sparkSession.conf.set(setting, "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set(setting, before)
    return [line for line in plan.splitlines() if "FileScan" in line and column in line]


BOUNDED = {
    "no_show_days": AT.no_show_days,
    "daily_work_minutes": AT.daily_work_minutes,
    "late_streaks": AT.late_streaks,
    "absence_streaks": AT.absence_streaks,
    "shift_coverage": RP.shift_coverage,
    "absentees_on_date": RP.absentees_on_date,
}


@pytest.mark.parametrize("job", BOUNDED.values(), ids=BOUNDED.keys())
def test_jobs_over_a_period_read_only_its_days(spark, data_dir, job):
    scans = _scans(job(spark, data_dir), "recorded_at")
    # One day is pushed down as an equality, longer periods as two bounds.
    bounds = ["EqualTo(att_date"] if job is RP.absentees_on_date else ["GreaterThanOrEqual(att_date", "LessThan(att_date"]
    assert scans and all(bound in scan for scan in scans for bound in bounds), scans


def test_jobs_over_a_period_read_only_its_month_folders(spark, data_dir):
    fresh = {name: _rows(job(spark, data_dir)) for name, job in BOUNDED.items()}
    spark.conf.set(ATTENDANCE_SNAPSHOT_SETTING, AT.publish_ingest(spark, data_dir))
    try:
        for name, job in BOUNDED.items():
            df = job(spark, data_dir)
            scans = _scans(df, "att_month")
            assert scans and all("PartitionFilters: [isnotnull(att_month" in s for s in scans), name
            assert _rows(df) == fresh[name], name
    finally:
        spark.conf.unset(ATTENDANCE_SNAPSHOT_SETTING)


def test_no_shows_are_appended_to_the_month_and_only_once(spark, data_dir):
    folder = AT.publish_ingest(spark, data_dir)
    before = set(read_table(spark, folder, "attendance").inputFiles())
    spark.conf.set(ATTENDANCE_SNAPSHOT_SETTING, folder)
    try:
        first = AT.record_no_shows(spark, data_dir)
        added = set(first.inputFiles()) - before
        assert before < set(first.inputFiles()) and all("att_month=2025-07-01" in f for f in added)
        assert AT.record_no_shows(spark, data_dir).count() == first.count()
    finally:
        spark.conf.unset(ATTENDANCE_SNAPSHOT_SETTING)


def test_audit_sample_is_repeatable_and_partition_independent(spark, data_dir):
    a = AT.audit_sample_records(spark, data_dir)
    t = Inputs(spark, data_dir)
    from timeclerk.operators.sampling import bernoulli_sample

    b = bernoulli_sample(t.classified.repartition(13, "att_date"), "attendance_id", 0.01, AT.AUDIT_SEED)
    ids_a = sorted(r.attendance_id for r in a.collect())
    ids_b = sorted(r.attendance_id for r in b.collect())
    assert ids_a == ids_b
    n = t.classified.count()
    assert abs(len(ids_a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    assert len(set(ids_a)) == len(ids_a)


def test_recompute_is_idempotent(spark, data_dir):
    t = Inputs(spark, data_dir)
    once = T.recompute_status(t.classified, t["employees"], t["shifts"])
    twice = T.recompute_status(once, t["employees"], t["shifts"])
    assert _rows(once) == _rows(twice)


def test_reports_read_a_published_snapshot(spark, data_dir):
    from timeclerk.plans import punches as PU
    from timeclerk.plans.inputs import PUNCH_SNAPSHOT_SETTING

    fresh = _rows(RP.monthly_summary(spark, data_dir))
    lookup = _rows(AT.employee_month_records(spark, data_dir))
    traffic = _rows(PU.device_hourly_traffic(spark, data_dir))
    spark.conf.set(ATTENDANCE_SNAPSHOT_SETTING, AT.publish_ingest(spark, data_dir))
    spark.conf.set(PUNCH_SNAPSHOT_SETTING, PU.publish_punches(spark, data_dir))
    try:
        assert _rows(RP.monthly_summary(spark, data_dir)) == fresh
        assert _rows(PU.device_hourly_traffic(spark, data_dir)) == traffic
        assert _rows(AT.employee_month_records(spark, data_dir)) == lookup
    finally:
        spark.conf.unset(ATTENDANCE_SNAPSHOT_SETTING)
        spark.conf.unset(PUNCH_SNAPSHOT_SETTING)
