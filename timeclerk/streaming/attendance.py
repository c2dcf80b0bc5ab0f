"""Attendance records classified as they arrive, with the batch load's result.

Which record an employee-day keeps depends on all records of that day. So a micro-batch
takes the stored records of the days that it touches, applies the rules of the batch load
to both, and stores the outcome. Records may come in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeclerk.functions import expressions as E
from timeclerk.operators.attendance_rules import decided_records, flag_attendance
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS
from timeclerk.streaming.merged import MergedTable, start, values_of


def attendance_table(spark: SparkSession, folder: str) -> MergedTable:
    """All records as received, with ``kept``, ``reasons`` and what the load makes of them."""
    return MergedTable(spark, folder, ["attendance_id"], "att_month")


def merge_attendance(table: MergedTable, batch: DataFrame, number: int, employees: DataFrame, shifts: DataFrame) -> None:
    """Decide the employee-days of a micro-batch anew, reading only their months."""
    if table.has(number):
        return
    stored = table.read(values_of(batch, E.month_start("att_date")), number)
    records = batch.select(*ATTENDANCE_COLUMNS)
    if stored is not None:
        days = batch.select("employee_id", "att_date").distinct()
        records = records.unionByName(stored.join(days, ["employee_id", "att_date"], "left_semi").select(*ATTENDANCE_COLUMNS))
    decided = decided_records(flag_attendance(records, employees, shifts))
    table.add(decided.withColumn("att_month", E.month_start("att_date")), number)


def start_attendance_stream(
    stream: DataFrame, employees: DataFrame, shifts: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start classifying ``stream`` into the table at ``table_dir``.

    Restarting with the same ``checkpoint_dir`` resumes after the last committed micro-batch.
    """
    table = attendance_table(stream.sparkSession, table_dir)
    return start(stream, lambda batch, n: merge_attendance(table, batch, n, employees, shifts), checkpoint_dir, available_now)


def kept_attendance(rows: DataFrame) -> DataFrame:
    """Rows of the table as the batch load publishes them."""
    final = {"status": "final_status", "clock_out": "final_clock_out"}
    return rows.where("kept").select(*[F.col(final.get(c, c)).alias(c) for c in ATTENDANCE_COLUMNS])


def read_attendance_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept records so far."""
    return kept_attendance(attendance_table(spark, table_dir).read())


def read_rejected_attendance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The other records as received, with every reason."""
    return attendance_table(spark, table_dir).read().where("NOT kept").select(*ATTENDANCE_COLUMNS, "reasons")
