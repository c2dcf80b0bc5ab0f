"""Badge punches ingested as they arrive, with the batch load's result.

Re-uploaded copies are equal in all columns, so the stored punches of the same day tell
whether one is known. No ids are remembered, and a punch is accepted however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeclerk.functions import expressions as E
from timeclerk.operators.punches import decided_punches, flag_punches
from timeclerk.sources.schemas import PUNCH_COLUMNS
from timeclerk.streaming.merged import MergedTable, start, values_of

#: Punches of a micro-batch that one task looks through for copies; each takes up to
#: about 600 bytes of its memory.
PUNCHES_PER_TASK = 250_000


def punch_table(spark: SparkSession, folder: str) -> MergedTable:
    """All punches; ``reasons`` is null where one was accepted."""
    return MergedTable(spark, folder, None, "punch_date")


def dealt_by_id(batch: DataFrame) -> DataFrame:
    """The punches in as many parts as their number asks for; copies, which share their id, meet."""
    return batch.select(*PUNCH_COLUMNS).repartition(batch.count() // PUNCHES_PER_TASK + 1, "punch_id")


def merge_punches(table: MergedTable, batch: DataFrame, number: int, employees: DataFrame) -> None:
    """Add the punches of a micro-batch that their days don't hold yet."""
    if table.has(number):
        return
    stored = table.read(values_of(batch, F.to_date("punch_ts")), number)
    new = dealt_by_id(batch)
    if stored is not None:
        new = new.join(stored.select("punch_id"), "punch_id", "left_anti").select(*PUNCH_COLUMNS)
    decided = decided_punches(flag_punches(new, employees))
    table.add(decided.withColumn("punch_date", F.to_date("punch_ts")), number)


def start_punch_stream(
    stream: DataFrame, employees: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    table = punch_table(stream.sparkSession, table_dir)
    return start(stream, lambda batch, n: merge_punches(table, batch, n, employees), checkpoint_dir, available_now)


def read_punch_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The accepted punches so far."""
    return punch_table(spark, table_dir).read().where(F.col("reasons").isNull()).select(*PUNCH_COLUMNS)


def read_rejected_punches(spark: SparkSession, table_dir: str) -> DataFrame:
    return punch_table(spark, table_dir).read().where(F.col("reasons").isNotNull()).select(*PUNCH_COLUMNS, "reasons")
