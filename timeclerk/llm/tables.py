"""Reading source tables and keeping intermediate ones."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from timeclerk.sources.storage import new_run_dir, write_new

#: With this setting Spark deletes the shuffle files of a write as soon as that is done.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that this process has written, by the tables that read them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    What follows doesn't compute it a second time, and a lost executor costs only
    the step that it was working on. Its shuffle files go with the end of the write.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        folder = write_new(df, new_run_dir(spark, name))
    finally:
        spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete the folder of a table that ``saved`` returned and nothing reads any more."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
