"""Where jobs write, and how they publish without overwriting what they read.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never a machine-local default). Each job run takes a
fresh folder, so a rerun never overwrites a snapshot another job may be
reading, and a failed run leaves no half-replaced table behind. A snapshot
counts as published once its manifest exists; writers create the manifest
last.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKAGE_FOLDER = "timeclerk"
MANIFEST = "_manifest"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` on this session."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder no earlier run used: ``<root>/timeclerk/<job>/<time>-<random>``."""
    base = (root or shared_work_dir(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{PACKAGE_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def write_new(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write ``df`` to a path that must not exist yet.

    ``cluster_by`` range-partitions the rows on those columns and sorts each
    task's rows by them, so every task writes a few files covering a narrow
    key range (a hot month is split across tasks instead of landing in one),
    and Parquet row-group statistics can skip files for point lookups.
    """
    if cluster_by:
        df = df.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def publish_manifest(spark: SparkSession, snapshot_dir: str, tables: dict[str, str]) -> str:
    """Mark a snapshot complete by writing its manifest after all its tables."""
    rows = [(name, path) for name, path in sorted(tables.items())]
    path = f"{snapshot_dir.rstrip('/')}/{MANIFEST}"
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_manifest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{snapshot_dir.rstrip('/')}/{MANIFEST}")
