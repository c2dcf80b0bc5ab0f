"""Corrections applied to published attendance as editors save them.

A micro-batch stores its corrections, then replays all known ones of the records that it
touches over the published table, with the rules of the batch merge. The result doesn't
depend on the order in which corrections arrive, and none is ever applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeclerk.functions import expressions as E
from timeclerk.operators.corrections import CORRECTION_COLUMNS, apply_corrections, split_valid
from timeclerk.plans.attendance import publish_attendance
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS
from timeclerk.sources.tables import read_published
from timeclerk.streaming.merged import MergedTable, start, values_of


def saved_corrections(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, f"{folder}/corrections", ["correction_id"], "att_month")


def corrected_records(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, f"{folder}/records", ["attendance_id"], "att_month")


def merge_corrections(
    spark: SparkSession, batch: DataFrame, number: int, base_dir: str, table_dir: str, employees: DataFrame, shifts: DataFrame
) -> None:
    """Store the corrections of a micro-batch and correct the records that they name.

    A correction carries its record's date, so only those months are read.
    """
    known, records = saved_corrections(spark, table_dir), corrected_records(spark, table_dir)
    month = E.month_start("att_date")
    if not known.has(number):
        known.add(batch.select(*CORRECTION_COLUMNS).withColumn("att_month", month), number)
    if records.has(number):
        return
    months = values_of(batch, month)
    ids = batch.select("attendance_id").distinct()
    base = read_published(spark, base_dir, "attendance", "att_month").where(F.col("att_month").isin(months))
    touched = base.join(ids, "attendance_id", "left_semi")
    theirs = known.read(months, number + 1).join(ids, "attendance_id", "left_semi")
    fixed = apply_corrections(touched, theirs, employees, shifts).snapshot
    records.add(fixed.withColumn("att_month", month), number)


def start_corrections_stream(
    corrections: DataFrame, base_dir: str, employees: DataFrame, shifts: DataFrame, table_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying a stream of corrections to the attendance published at ``base_dir``."""
    spark = corrections.sparkSession

    def merge(batch: DataFrame, number: int) -> None:
        merge_corrections(spark, batch, number, base_dir, table_dir, employees, shifts)

    return start(corrections, merge, checkpoint_dir, available_now)


def current_table(spark: SparkSession, base_dir: str, table_dir: str) -> DataFrame:
    """The published attendance with every corrected record in its latest state."""
    base = read_published(spark, base_dir, "attendance", "att_month").select(*ATTENDANCE_COLUMNS)
    changed = corrected_records(spark, table_dir).read()
    if changed is None:
        return base
    return base.join(changed.select("attendance_id"), "attendance_id", "left_anti").unionByName(changed.select(*ATTENDANCE_COLUMNS))


def publish_current(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Publish the current table as a new snapshot, from which a new stream can start."""
    return publish_attendance(spark, current_table(spark, base_dir, table_dir), "corrections_compacted")


def read_rejected_corrections(spark: SparkSession, base_dir: str, table_dir: str) -> DataFrame:
    """Corrections that name no published record or carry an unknown status, with reasons."""
    base = read_published(spark, base_dir, "attendance", "att_month")
    return split_valid(base, saved_corrections(spark, table_dir).read())[1]
