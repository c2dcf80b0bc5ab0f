"""Tables that micro-batches update, kept as Parquet folders without a table format.

A micro-batch writes the rows that it adds or changes to a new folder. It counts once its
commit lists that folder together with the earlier ones that still hold rows, so a batch
that failed halfway leaves nothing that a reader sees, and one that runs again after a
restart finds its commit and does nothing. Of the rows with one key the latest counts.

``FOLDERS`` folders of about equal age are merged into one as soon as there are so many.
A table after thousands of micro-batches is thus still one scan of a few dozen folders.
Merged folders stay on storage for readers that began earlier.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from timeclerk.sources.storage import write_new

FOLDERS = 8
COMMIT = "batch bigint, folder string, level int"


class MergedTable:
    """The table in ``folder``, whose rows ``key`` names (None: rows are never changed).

    ``partition_by`` is a column by which folders are divided, so that a micro-batch reads
    only the months or days it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, key: list[str] | None, partition_by: str | None = None) -> None:
        self.spark, self.folder, self.key, self.partition_by = spark, folder, key, partition_by

    def _commit(self, batch: int | str) -> list:
        """The folders that a batch's commit lists, oldest first; none without a commit."""
        try:
            return self.spark.read.schema(COMMIT).json(f"{self.folder}/commits/{batch}").orderBy("batch").collect()
        except AnalysisException:
            return []

    def _latest(self, before: int | None = None) -> list:
        """The newest commit. Batches are numbered without gaps, so the one before is read directly."""
        if before and (found := self._commit(f"{before - 1:010d}")):
            return found
        named = self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true")
        try:
            newest = named.json(f"{self.folder}/commits").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return []
        return [] if newest is None else self._commit(f"{newest:010d}")

    def _rows(self, folders: list[str], values: list | None) -> DataFrame:
        rows = self.spark.read.option("basePath", f"{self.folder}/rows").parquet(*folders).drop("part")
        if values is not None:
            rows = rows.where(F.col(self.partition_by).isin(values))
        if self.key is None:
            return rows
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*rows.columns), "version").alias("row")).select("row.*")

    def read(self, values: list | None = None, before: int | None = None) -> DataFrame | None:
        """The current rows, of some ``values`` of the partition column only if given; None before
        the first commit. ``before`` is the micro-batch that asks."""
        commit = self._latest(before)
        return self._rows([r.folder for r in commit], values).drop("version") if commit else None

    def _write(self, rows: DataFrame) -> str:
        if self.partition_by:
            rows = rows.hint("rebalance", self.partition_by)
        return write_new(rows, f"{self.folder}/rows/part=p{uuid.uuid4().hex}", [self.partition_by] if self.partition_by else None)

    def has(self, batch: int) -> bool:
        return bool(self._commit(f"{batch:010d}"))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Commit the rows that ``batch`` adds or changes."""
        folders = [(r.folder, r.level) for r in self._latest(batch)]
        folders.append((self._write(rows.withColumn("version", F.lit(batch).cast("bigint"))), 0))
        level = 0
        while len(same := [folder for folder, own in folders if own == level]) >= FOLDERS:
            merged = (self._write(self._rows(same, None)), level + 1)
            folders = [one for one in folders if one[1] != level] + [merged]
            level += 1
        listed = self.spark.createDataFrame([(batch, *one) for one in folders], COMMIT)
        listed.coalesce(1).write.mode("append").json(f"{self.folder}/commits/{batch:010d}")


def start(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run ``merge`` on each micro-batch, kept in memory or on disk while it runs.

    A table belongs to one checkpoint folder, since that numbers its micro-batches.
    """

    def each(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            merge(batch, number)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def values_of(batch: DataFrame, value: F.Column) -> list:
    """The different months or days of a batch, without nulls."""
    return [r[0] for r in batch.select(value).distinct().collect() if r[0] is not None]


def file_stream(spark: SparkSession, schema, folders: str, files_per_batch: int | None = None) -> DataFrame:
    """New files in ``folders`` (a pattern may name several) as a stream, whatever their order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folders)
