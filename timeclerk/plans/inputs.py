"""Lazy access to the tables of one data folder and the derived inputs jobs share."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timeclerk.functions import expressions as E
from timeclerk.operators.attendance_rules import LoadResult, load_attendance
from timeclerk.operators.punches import accepted_with_copies, load_punches
from timeclerk.sources.tables import read_published, read_table


# Session settings naming published snapshots (folders written by the load
# jobs). When set, reports read the published table instead of re-running the
# load from the raw records.
ATTENDANCE_SNAPSHOT_SETTING = "timeclerk.attendance.snapshot"
PUNCH_SNAPSHOT_SETTING = "timeclerk.punches.snapshot"


class Inputs:
    """Tables of ``data_dir`` read under their fixed schemas, plus the
    classified attendance every report starts from (built lazily, so each
    report plans only the columns and months it needs).

    With ``timeclerk.attendance.snapshot`` (or ``timeclerk.punches.snapshot``)
    set on the session, the classified attendance (or accepted punches) are
    read from that published snapshot; its month (day) folders and
    per-employee clustering then let Parquet skip what a report does not need.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _snapshot(self, setting: str) -> str | None:
        value = self.spark.conf.get(setting, None)
        return value or None

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def attendance_load(self) -> LoadResult:
        return load_attendance(self["attendance"], self["employees"], self["shifts"])

    @property
    def uses_snapshot(self) -> bool:
        """Whether classified attendance comes from a published snapshot."""
        return self.attendance_snapshot is not None

    @property
    def attendance_snapshot(self) -> str | None:
        """Folder of the published attendance that the session names, if any."""
        return self._snapshot(ATTENDANCE_SNAPSHOT_SETTING)

    @property
    def classified(self) -> DataFrame:
        """Kept, classified attendance records (the attendance load's output)."""
        snapshot = self.attendance_snapshot
        if snapshot:
            return read_published(self.spark, snapshot, "attendance", "att_month")
        return self.attendance_load.kept

    def classified_between(self, start: date, end: date) -> DataFrame:
        """Classified records dated ``start`` to ``end``, both included.

        Every employee-day is decided within itself, so loading the raw records
        of these days alone gives the same result as the whole load.
        """
        after = end + timedelta(days=1)
        days = E.in_half_open("att_date", start, after)
        if self.uses_snapshot:
            return E.prune_months(self.classified, start, after).where(days)
        return load_attendance(self["attendance"].where(days), self["employees"], self["shifts"]).kept

    @cached_property
    def punch_load(self):
        return load_punches(self["clock_punches"], self["employees"])

    @property
    def punches(self) -> DataFrame:
        """Accepted, de-duplicated badge punches (the punch load's output)."""
        snapshot = self._snapshot(PUNCH_SNAPSHOT_SETTING)
        if snapshot:
            return read_table(self.spark, snapshot, "clock_punches")
        return self.punch_load.kept

    @property
    def punches_with_copies(self) -> DataFrame:
        """``punches`` for figures that re-uploaded copies don't change."""
        if self._snapshot(PUNCH_SNAPSHOT_SETTING):
            return self.punches
        return accepted_with_copies(self["clock_punches"], self["employees"])
