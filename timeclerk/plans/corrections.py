"""Correction-feed jobs: merge into a new snapshot, latest edit, audit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from timeclerk.operators import corrections as K
from timeclerk.plans.attendance import publish_attendance
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.tables import read_table


def apply_attendance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid corrections over classified attendance; write a new snapshot
    and quarantine rejected corrections."""
    t = Inputs(spark, data_dir)
    # The snapshot and the quarantine both read the classified records;
    # keep them for the two writes instead of classifying twice.
    classified = t.classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = K.apply_corrections(classified, t["attendance_corrections"], t["employees"], t["shifts"])
        run = publish_attendance(
            spark, out.snapshot, "apply_attendance_corrections", {"attendance_corrections": out.rejected}
        )
    finally:
        classified.unpersist()
    return read_table(spark, run, "attendance")


def latest_correction_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.latest_per_record(Inputs(spark, data_dir)["attendance_corrections"])


def corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return K.audit(t.classified, t["attendance_corrections"], t["employees"], t["shifts"])
