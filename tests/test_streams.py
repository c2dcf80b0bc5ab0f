"""Streams over records out of order, in many micro-batches, with a restart."""

import os

import pytest
from pyspark.sql import functions as F

from timeclerk.plans.attendance import publish_ingest
from timeclerk.plans.corrections import apply_attendance_corrections
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.schemas import TABLES
from timeclerk.streaming import attendance, corrections, derived, merged, punches
from timeclerk.streaming.merged import MergedTable, file_stream

MICRO_BATCHES = 8


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def replay(spark, folder, name, feed, run, batches=3):
    """The rows of a table dealt at random over files, one a micro-batch; copies stay apart."""
    rows = Inputs(spark, folder)[name].orderBy("notes" if name != "clock_punches" else "device_id")
    for half, seed in (("a", 1), ("b", 2)):
        part = rows.sample(0.6, seed) if half == "a" else rows
        part.repartition(batches if half == "a" else 1).write.parquet(f"{feed}/{half}")
        run(file_stream(spark, TABLES[name], f"{feed}/*", files_per_batch=1)).awaitTermination()


def rows_of(frame):
    return sorted(map(repr, frame.collect()))


def test_attendance_in_any_order(spark, folder, tmp_path):
    t = Inputs(spark, folder)
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    replay(
        spark, folder, "attendance", f"{tmp_path}/feed",
        lambda feed: attendance.start_attendance_stream(feed, t["employees"], t["shifts"], table, checkpoint),
        MICRO_BATCHES,
    )
    assert rows_of(attendance.read_attendance_stream_table(spark, table)) == rows_of(t.attendance_load.kept)
    found = attendance.read_rejected_attendance(spark, table)
    assert rows_of(found) == rows_of(t.attendance_load.rejected)
    folders = attendance.attendance_table(spark, table)._latest()
    assert len(folders) < merged.FOLDERS <= MICRO_BATCHES


def test_punches_in_any_order(spark, folder, tmp_path):
    t = Inputs(spark, folder)
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    replay(
        spark, folder, "clock_punches", f"{tmp_path}/feed",
        lambda feed: punches.start_punch_stream(feed, t["employees"], table, checkpoint),
    )
    assert rows_of(punches.read_punch_stream_table(spark, table)) == rows_of(t.punch_load.kept)
    assert rows_of(punches.read_rejected_punches(spark, table)) == rows_of(t.punch_load.rejected)


def test_corrections_in_any_order(spark, folder, tmp_path):
    t, base = Inputs(spark, folder), publish_ingest(spark, folder)
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    replay(
        spark, folder, "attendance_corrections", f"{tmp_path}/feed",
        lambda feed: corrections.start_corrections_stream(feed, base, t["employees"], t["shifts"], table, checkpoint),
    )
    expected = rows_of(apply_attendance_corrections(spark, folder))
    assert rows_of(corrections.current_table(spark, base, table)) == expected


def test_batches_count_once_and_folders_merge(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["id"])
    assert table.read() is None
    for number in range(20):
        assert not table.has(number)
        table.add(spark.createDataFrame([(number % 7, number), (100 + number, number)], "id int, value int"), number)
        assert table.has(number)
        assert len(table._latest()) <= 2 * merged.FOLDERS
    expected = {(i, max(n for n in range(20) if n % 7 == i)) for i in range(7)} | {(100 + n, n) for n in range(20)}
    assert {tuple(r) for r in table.read().collect()} == expected


def test_punches_are_dealt_by_their_number(spark, folder, monkeypatch):
    monkeypatch.setattr(punches, "PUNCHES_PER_TASK", 100)
    batch = Inputs(spark, folder)["clock_punches"].limit(1950)
    dealt = punches.dealt_by_id(batch)
    assert dealt.rdd.getNumPartitions() == batch.count() // 100 + 1 > 8


@pytest.mark.parametrize("start", ["start_device_traffic", "start_people_on_site"])
def test_punches_are_grouped_before_they_are_joined(spark, folder, tmp_path, monkeypatch, start):
    monkeypatch.setattr(derived, "_follow_punches", lambda stream, employees, table, figures, compute, *rest: compute)
    t = Inputs(spark, folder)
    compute = getattr(derived, start)(t["clock_punches"], t["employees"], "", str(tmp_path), "")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = t["clock_punches"].withColumn("reasons", F.lit(None).cast("array<string>"))
        plan = compute(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined = plan[plan.index("Join LeftSemi") :].splitlines()[1:]
    assert next(line for line in joined if "Filter" not in line and "Project" not in line).lstrip(" :+-").startswith("Aggregate")
