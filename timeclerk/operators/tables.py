"""Table-level writes expressed as DataFrame transforms: inserts and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclerk.operators.ids import assign_consecutive_ids, next_id


def insert_ignore(target: DataFrame, rows: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """``target`` plus the rows of ``rows`` whose key is not in ``target``.

    Existing rows win; within the batch the first row in ``order_by`` order
    wins. Running it again with the same batch changes nothing.
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    first = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    new = first.join(target.select(*key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def with_defaults(schema: T.StructType, rows: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """``rows`` with the columns of ``schema``; those they lack take ``defaults``
    (or NULL). An explicit NULL in ``rows`` stays NULL."""
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_with_defaults(target: DataFrame, rows: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """``target`` and ``rows``, completed by ``with_defaults``."""
    return target.unionByName(with_defaults(target.schema, rows, defaults))


# Column defaults the schema declares: shifts get 10 minutes of grace and
# employees start Active when the inserted rows omit those columns.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "shifts": {"grace_minutes": 10},
    "employees": {"status": "Active"},
}


def rows_to_insert(schema: T.StructType, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` as a bulk insert into ``table`` stores them: omitted columns take
    the schema default (or NULL); an explicit NULL stays NULL. Employee status is
    written in its canonical spelling."""
    out = with_defaults(schema, rows, COLUMN_DEFAULTS.get(table, {}))
    if table != "employees":
        return out
    status = F.lower(F.trim("status"))
    canonical = F.when(status == "active", "Active").when(status == "inactive", "Inactive")
    return out.withColumn("status", canonical.otherwise(F.col("status")))


def append_rows(target: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """``target`` after a bulk insert of ``rows`` into ``table``."""
    return target.unionByName(rows_to_insert(target.schema, rows, table))


def assign_ids(rows: DataFrame, target: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """New rows with consecutive ids above the largest in ``target`` (from 1
    if it is empty), in ``order_by`` order; the first column buckets the work."""
    return assign_consecutive_ids(rows, id_col, next_id(target, id_col), order_by[0], order_by[1:], None)


def empty_like(schema: T.StructType, spark) -> DataFrame:
    return spark.createDataFrame([], schema)
