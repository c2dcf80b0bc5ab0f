"""Readers for the source tables and for snapshots written by the jobs.

A table lives at ``<folder>/<name>.parquet``, either as one file or as a
folder of part files (possibly partitioned, e.g. ``att_month=...``). Both are
read the same way and projected onto the fixed schema, so partition columns
added by a writer never leak into a job's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table under its fixed schema (columns in schema order)."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_written(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read back a folder written by a job, keeping ``columns`` in that order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_published(spark: SparkSession, folder: str, name: str, partition_column: str) -> DataFrame:
    """A published table under its fixed schema plus its partition column, so
    filters on that column prune folders. Falls back to the schema columns
    when the table is not partitioned."""
    df = spark.read.parquet(table_path(folder, name))
    cols = [f.name for f in TABLES[name].fields]
    extra = [partition_column] if partition_column in df.columns else []
    return df.select(*cols, *extra)
