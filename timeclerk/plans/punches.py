"""Badge-punch jobs: load, daily presence from punches, intervals, traffic, feed health."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import punch_clocks as K
from timeclerk.operators import punches as P
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.schemas import PUNCH_COLUMNS
from timeclerk.sources.storage import new_run_dir, publish_manifest, write_new
from timeclerk.sources.tables import read_table, read_written, table_path


def write_punches(df: DataFrame, folder: str) -> str:
    """Write punches partitioned by date of ``punch_ts``, clustered by employee. Columns
    beyond those of the schema are kept."""
    more = [c for c in df.columns if c not in PUNCH_COLUMNS]
    return write_new(
        df.select(*PUNCH_COLUMNS, *more).withColumn("punch_date", F.to_date("punch_ts")),
        table_path(folder, "clock_punches"),
        partition_by=["punch_date"],
        cluster_by=["punch_date", "employee_id", "punch_ts"],
    )


def ingest_clock_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-uploads, validate employee and direction, write clean punches by
    day and quarantine the rest."""
    return read_table(spark, publish_punches(spark, data_dir), "clock_punches")


def publish_punches(spark: SparkSession, data_dir: str) -> str:
    """Run the punch load and publish it; return the snapshot folder."""
    t = Inputs(spark, data_dir)
    flagged = P.flag_punches(t["clock_punches"], t["employees"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load = P.split_punches(flagged)
        run = new_run_dir(spark, "ingest_clock_punches")
        paths = {
            "clock_punches": write_punches(load.kept, run),
            "quarantine": write_new(load.rejected, f"{run}/quarantine/clock_punches.parquet"),
        }
        publish_manifest(spark, run, paths)
    finally:
        flagged.unpersist()
    return run


def correct_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clocks run wrong and write all punches with corrected times.

    The delays of all devices are published beside the punches, so that somebody can go
    and set the clocks.
    """
    t = Inputs(spark, data_dir)
    run = new_run_dir(spark, "correct_device_clocks")
    paths = {"device_delays": write_new(K.device_delays(t.punches), table_path(run, "device_delays"))}
    errors = K.clock_errors(read_written(spark, paths["device_delays"]))
    paths["clock_punches"] = write_punches(K.correct_punch_times(t.punches, errors), run)
    publish_manifest(spark, run, paths)
    return read_written(spark, paths["clock_punches"], [*PUNCH_COLUMNS, "correction_seconds"])


def derive_attendance_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return P.daily_first_in_last_out(t.punches).select("employee_id", "att_date", "clock_in", "clock_out", "punches")


def reconcile_attendance_with_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return P.reconcile(t.classified, P.daily_first_in_last_out(t.punches))


def work_intervals_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.work_intervals(Inputs(spark, data_dir).punches)


def peak_people_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most people on site at once on each day, for fire limits and space planning."""
    return P.peak_occupancy(P.work_intervals(Inputs(spark, data_dir).punches))


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of employees whose badges one person may carry."""
    return P.buddy_pairs(Inputs(spark, data_dir).punches)


def double_tap_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.double_taps(Inputs(spark, data_dir).punches)


def device_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hourly_traffic(Inputs(spark, data_dir).punches)


def late_uploaded_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.late_uploads(Inputs(spark, data_dir)["clock_punches"])


def unknown_badge_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return P.unknown_badges(t["clock_punches"], t["employees"])
