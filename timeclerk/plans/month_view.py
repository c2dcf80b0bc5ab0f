"""The monthly attendance view kept as a table, and brought up to date by its changes.

A stored view is a folder with one part for each version: the whole view first, then
only the rows that a refresh has changed. Of an employee-month the latest version counts.
Nothing stored is rewritten, so readers and a failed refresh never meet half a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import reports as R
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.storage import new_run_dir, write_new
from timeclerk.sources.tables import read_written

KEY = ["employee_id", "y", "m"]


def store_month_view(spark: SparkSession, data_dir: str) -> str:
    """Write the whole view to a new folder and return that."""
    t = Inputs(spark, data_dir)
    folder = new_run_dir(spark, "month_view")
    write_new(R.attendance_month_view(t.classified, t["employees"]), f"{folder}/version=0")
    return folder


def read_month_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored view with all changes."""
    latest = F.max_by(F.struct(*R.VIEW_COLUMNS), "version").alias("row")
    return spark.read.parquet(folder).groupBy(*KEY).agg(latest).select("row.*")


def refresh_month_view(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the corrections to the view stored in ``folder``; returns the changed rows.

    Without a folder the view is stored first. Running it again changes nothing.
    """
    t = Inputs(spark, data_dir)
    folder = folder or store_month_view(spark, data_dir)
    changes = R.month_view_changes(
        read_month_view(spark, folder), t.classified, t["attendance_corrections"], t["employees"], t["shifts"]
    )
    version = spark.read.parquet(folder).agg(F.max("version")).first()[0] + 1
    return read_written(spark, write_new(changes, f"{folder}/version={version}"), R.VIEW_COLUMNS)
