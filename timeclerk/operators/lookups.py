"""Joins against the small lookup tables, with a checked broadcast.

Departments, roles, shifts and holidays are fixed-size lookups. Broadcasting
them removes a shuffle of the large side, but only after their row count is
checked: a lookup that has grown past the bound is joined the ordinary way
(sort-merge, or whatever adaptive execution picks at run time).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000
# How long a size check is reused for the same plan over the same files.
CHECK_REUSE_SECONDS = 300.0

_checked: dict[tuple, tuple[bool, float]] = {}


def _fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting at most one more.

    The answer is reused for a few minutes for the same plan over the same
    files (a rewritten table lists new files, so it is checked again); one
    report would otherwise re-count the same lookups several times.
    """
    try:
        key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    except Exception:
        key = None
    now = time.monotonic()
    if key is not None and key in _checked and now - _checked[key][1] < CHECK_REUSE_SECONDS:
        return _checked[key][0]
    fits = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _checked[key] = (fits, now)
    return fits


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Beyond the bound the join is left to the planner (sort-merge, or a
    broadcast that adaptive execution picks from measured sizes).
    """
    return F.broadcast(df) if _fits(df, max_rows) else df


def employee_shifts(employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """One row per employee with the current shift's bounds and grace.

    ``shift_known`` is false when the employee's ``shift_id`` names no shift;
    the bounds are then NULL, so no deadline or default clock-out exists.
    """
    s = broadcast_if_small(
        shifts.select("shift_id", "shift_start", "shift_end", "grace_minutes").withColumn(
            "shift_known", F.lit(True)
        )
    )
    return (
        employees.select("employee_id", "shift_id")
        .join(s, "shift_id", "left")
        .select(
            "employee_id",
            "shift_id",
            "shift_start",
            "shift_end",
            "grace_minutes",
            F.coalesce("shift_known", F.lit(False)).alias("shift_known"),
            F.lit(True).alias("employee_known"),
        )
    )
