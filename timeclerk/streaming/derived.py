"""Figures kept current while attendance and punches stream in.

Each follows the table of its stream: after a micro-batch is merged, the figures of the
days, hours or people that it touched are computed again from that table and replace the
stored ones. Late and repeated records thus need no memory of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import employee_shifts
from timeclerk.operators.punches import hourly_traffic
from timeclerk.streaming.attendance import attendance_table, kept_attendance, merge_attendance
from timeclerk.streaming.merged import MergedTable, start, values_of
from timeclerk.streaming.punches import merge_punches, punch_table

Follow = Callable[[DataFrame, DataFrame], DataFrame]


def _follow(table: MergedTable, merge: Callable, value: F.Column, figures: MergedTable, compute: Follow):
    """After ``merge``, store what ``compute`` makes of the batch and the table's touched parts."""

    def each(batch: DataFrame, number: int) -> None:
        merge(batch, number)
        if not figures.has(number):
            figures.add(compute(batch, table.read(values_of(batch, value), number + 1)), number)

    return each


def _follow_attendance(stream, employees, shifts, table_dir, figures, compute, checkpoint_dir, available_now) -> StreamingQuery:
    table = attendance_table(stream.sparkSession, table_dir)

    def merge(batch: DataFrame, number: int) -> None:
        merge_attendance(table, batch, number, employees, shifts)

    return start(stream, _follow(table, merge, E.month_start("att_date"), figures, compute), checkpoint_dir, available_now)


def _follow_punches(stream, employees, table_dir, figures, compute, checkpoint_dir, available_now) -> StreamingQuery:
    table = punch_table(stream.sparkSession, table_dir)

    def merge(batch: DataFrame, number: int) -> None:
        merge_punches(table, batch, number, employees)

    return start(stream, _follow(table, merge, F.to_date("punch_ts"), figures, compute), checkpoint_dir, available_now)


def status_counts(spark, folder: str) -> MergedTable:
    return MergedTable(spark, folder, ["att_date", "status"])


def start_daily_status_counts(
    stream: DataFrame, employees: DataFrame, shifts: DataFrame, table_dir: str, counts_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Classify ``stream`` into ``table_dir`` and keep the records per day and status counted."""

    def count(batch: DataFrame, rows: DataFrame) -> DataFrame:
        days = kept_attendance(rows).join(batch.select("att_date").distinct(), "att_date", "left_semi")
        # Every status gets a row, so that one which no longer occurs falls to zero.
        each = F.array(*[F.struct(F.lit(s).alias("status"), F.count_if(F.col("status") == s).alias("records")) for s in E.ATTENDANCE_CODES])
        return days.groupBy("att_date").agg(each.alias("each")).select("att_date", F.inline("each"))

    counts = status_counts(stream.sparkSession, counts_dir)
    return _follow_attendance(stream, employees, shifts, table_dir, counts, count, checkpoint_dir, available_now)


def read_daily_status_counts(spark, counts_dir: str) -> DataFrame:
    return status_counts(spark, counts_dir).read().where("records > 0").select("att_date", "status", "records")


def late_alerts(spark, folder: str) -> MergedTable:
    return MergedTable(spark, folder, ["attendance_id"])


def start_late_alerts(
    stream: DataFrame, employees: DataFrame, shifts: DataFrame, table_dir: str, alerts_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Classify ``stream`` into ``table_dir`` and keep one alert for each late record.

    An alert is withdrawn if an earlier record of the same day turns up afterwards.
    """
    grace = employee_shifts(employees, shifts).select("employee_id", "shift_start", "grace_minutes")

    def alert(batch: DataFrame, rows: DataFrame) -> DataFrame:
        touched = rows.join(batch.select("employee_id", "att_date").distinct(), ["employee_id", "att_date"], "left_semi")
        late = touched.where(F.col("final_status") == "L").join(grace, "employee_id", "left")
        minutes = E.minutes_late("clock_in", E.shift_deadline("att_date", "shift_start", "grace_minutes"))
        return late.select("attendance_id", "employee_id", "att_date", minutes.alias("minutes_late"), F.col("kept").alias("stands"))

    alerts = late_alerts(stream.sparkSession, alerts_dir)
    return _follow_attendance(stream, employees, shifts, table_dir, alerts, alert, checkpoint_dir, available_now)


def read_late_alerts(spark, alerts_dir: str) -> DataFrame:
    return late_alerts(spark, alerts_dir).read().where("stands").select("attendance_id", "employee_id", "att_date", "minutes_late")


def device_traffic(spark, folder: str) -> MergedTable:
    return MergedTable(spark, folder, ["device_id", "hour"])


def start_device_traffic(
    stream: DataFrame, employees: DataFrame, table_dir: str, traffic_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest ``stream`` into ``table_dir`` and keep the traffic per device and hour current."""

    def count(batch: DataFrame, rows: DataFrame) -> DataFrame:
        touched = batch.select("device_id", E.hour_start("punch_ts").alias("hour")).distinct()
        # Counted before the join, so that it sorts hours and not all punches of these days.
        return hourly_traffic(rows.where(F.col("reasons").isNull())).join(touched, ["device_id", "hour"], "left_semi")

    traffic = device_traffic(stream.sparkSession, traffic_dir)
    return _follow_punches(stream, employees, table_dir, traffic, count, checkpoint_dir, available_now)


def read_device_traffic(spark, traffic_dir: str) -> DataFrame:
    return device_traffic(spark, traffic_dir).read().select("device_id", "hour", "punches", "people", "ins", "outs")


def last_punches(spark, folder: str) -> MergedTable:
    return MergedTable(spark, folder, ["employee_id"])


def start_people_on_site(
    stream: DataFrame, employees: DataFrame, table_dir: str, people_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest ``stream`` into ``table_dir`` and keep everybody's last punch, for a roll call."""
    people = last_punches(stream.sparkSession, people_dir)
    last = F.max(F.struct("punch_ts", "punch_id", "direction", "device_id")).alias("last")

    def latest(batch: DataFrame, rows: DataFrame) -> DataFrame:
        touched = batch.select("employee_id").distinct()
        columns = ["employee_id", "punch_ts", "punch_id", "direction", "device_id"]
        found = rows.where(F.col("reasons").isNull()).select(*columns)
        before = people.read()
        if before is not None:
            found = found.unionByName(before.select(*columns))
        # The last punches are found before the join, so that it sorts people and not all punches.
        return found.groupBy("employee_id").agg(last).join(touched, "employee_id", "left_semi").select("employee_id", "last.*")

    return _follow_punches(stream, employees, table_dir, people, latest, checkpoint_dir, available_now)


def read_people_on_site(spark, people_dir: str, employees: DataFrame) -> DataFrame:
    """Everybody whose last punch was an arrival, with its door and time."""
    names = employees.select("employee_id", E.full_name().alias("employee_name"))
    here = last_punches(spark, people_dir).read().where(F.col("direction") == "IN")
    return here.join(names, "employee_id").select("employee_id", "employee_name", "device_id", "punch_ts")
