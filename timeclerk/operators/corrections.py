"""Correction feed: latest edit per record, replayed merge and audit.

A correction is a complete replacement of one record's clock-in, clock-out,
status and notes. Replayed in (changed_at, correction_id) order, a record's
final state depends only on its last valid correction and the clock-in just
before it (the update rule infers the status again when the new status is
NULL, or when the clock-in changed between two non-NULL values). So the merge
needs no sequential loop: a grouped maximum gives each record's last
correction, and a second one over the remaining corrections gives the
clock-in just before it. Both are pre-aggregated per task, so a record edited
any number of times never has its whole history in one task. The audit,
which compares every correction with its predecessor, uses a window per
record: a record's history is its own edits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import employee_shifts
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS

CORRECTION_COLUMNS = [
    "correction_id",
    "attendance_id",
    "employee_id",
    "att_date",
    "clock_in",
    "clock_out",
    "status",
    "notes",
    "changed_at",
]


@dataclass
class CorrectionOutcome:
    snapshot: DataFrame
    rejected: DataFrame


def latest_per_record(corrections: DataFrame) -> DataFrame:
    """The latest correction of each record (ties: highest id) and how many it has."""
    latest = F.max(F.struct("changed_at", "correction_id", *[c for c in CORRECTION_COLUMNS if c not in ("changed_at", "correction_id")]))
    agg = corrections.groupBy("attendance_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("corrections"))
    return agg.select(
        "attendance_id",
        *[F.col(f"_l.{c}").alias(c) for c in CORRECTION_COLUMNS if c != "attendance_id"],
        "corrections",
    ).select("attendance_id", "correction_id", "employee_id", "att_date", "clock_in", "clock_out", "status", "notes", "changed_at", "corrections")


def split_valid(classified: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) corrections. Valid ones name a classified record and
    carry a NULL or allowed status after cleaning; rejected ones get reasons."""
    ids = classified.select("attendance_id", F.lit(True).alias("_exists"))
    x = corrections.join(ids, "attendance_id", "left").withColumn("_st", E.clean_code("status"))
    unknown = F.col("_exists").isNull()
    bad = ~E.valid_attendance_code("_st")
    reasons = F.filter(
        F.array(F.when(unknown, F.lit("unknown_record")), F.when(bad, F.lit("bad_status"))),
        lambda r: r.isNotNull(),
    )
    valid = x.where(~unknown & ~bad).withColumn("status", F.col("_st")).select(*CORRECTION_COLUMNS)
    rejected = x.where(unknown | bad).select(*CORRECTION_COLUMNS, reasons.alias("reasons"))
    return valid, rejected


def _record_state(classified: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    es = employee_shifts(employees, shifts).select("employee_id", "shift_start", "shift_end", "grace_minutes")
    return classified.select(*ATTENDANCE_COLUMNS).join(es, "employee_id", "left")


def _status_after(supplied: F.Column, new_in: F.Column, old_in: F.Column, deadline: F.Column) -> F.Column:
    """Status after one correction under the update rule."""
    changed = old_in.isNotNull() & new_in.isNotNull() & (old_in != new_in)
    return F.when(supplied.isNull() | changed, E.infer_status(new_in, deadline)).otherwise(supplied)


def _ordered(valid: DataFrame) -> DataFrame:
    w = Window.partitionBy("attendance_id").orderBy("changed_at", "correction_id")
    return (
        valid.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev_in", F.lag("clock_in", 1).over(w))
        .withColumn("_prev2_in", F.lag("clock_in", 2).over(w))
        .withColumn("_prev_status", F.lag("status", 1).over(w))
        .withColumn("_last", F.lead("correction_id", 1).over(w).isNull())
    )


def _status_ok(corrections: DataFrame) -> DataFrame:
    """Corrections whose status is NULL or an allowed code, status cleaned."""
    st = E.clean_code("status")
    return corrections.where(E.valid_attendance_code(st)).withColumn("status", st).select(*CORRECTION_COLUMNS)


def apply_corrections(
    classified: DataFrame, corrections: DataFrame, employees: DataFrame, shifts: DataFrame
) -> CorrectionOutcome:
    """Classified attendance with every valid correction replayed in order.

    Corrections naming no classified record never match the left join from
    the records, so the snapshot reads the classified records once; the
    rejected corrections (for the quarantine) are a separate output.
    """
    _, rejected = split_valid(classified, corrections)
    valid = _status_ok(corrections)
    order = ["changed_at", "correction_id"]
    latest = valid.groupBy("attendance_id").agg(
        F.max(F.struct(*order, "clock_in", "clock_out", "status", "notes")).alias("_l"),
        F.count(F.lit(1)).alias("_c_n"),
    )
    before = (
        valid.join(latest.select("attendance_id", F.col("_l.correction_id").alias("_lcid")), "attendance_id")
        .where(F.col("correction_id") != F.col("_lcid"))
        .groupBy("attendance_id")
        .agg(F.max(F.struct(*order, "clock_in")).alias("_p"))
    )
    last = latest.join(before, "attendance_id", "left").select(
        "attendance_id",
        F.col("_l.clock_in").alias("_c_in"),
        F.col("_l.clock_out").alias("_c_out"),
        F.col("_l.status").alias("_c_status"),
        F.col("_l.notes").alias("_c_notes"),
        F.col("_p.clock_in").alias("_c_prev_in"),
        "_c_n",
        F.lit(True).alias("_corrected"),
    )
    x = _record_state(classified, employees, shifts).join(last, "attendance_id", "left")
    deadline = E.shift_deadline("att_date", "shift_start", "grace_minutes")
    old_in = F.when(F.col("_c_n") == 1, F.col("clock_in")).otherwise(F.col("_c_prev_in"))
    status = _status_after(F.col("_c_status"), F.col("_c_in"), old_in, deadline)
    corrected = F.coalesce(F.col("_corrected"), F.lit(False))
    x = x.select(
        "attendance_id",
        "employee_id",
        "att_date",
        F.when(corrected, F.col("_c_in")).otherwise(F.col("clock_in")).alias("clock_in"),
        F.when(corrected, F.col("_c_out")).otherwise(F.col("clock_out")).alias("clock_out"),
        F.when(corrected, status).otherwise(F.col("status")).alias("status"),
        F.when(corrected, F.col("_c_notes")).otherwise(F.col("notes")).alias("notes"),
        "recorded_at",
        "shift_end",
        corrected.alias("_corrected"),
    )
    x = x.withColumn(
        "clock_out",
        F.when(
            F.col("_corrected"), E.default_clock_out("clock_out", "status", "att_date", "shift_end")
        ).otherwise(F.col("clock_out")),
    )
    return CorrectionOutcome(snapshot=x.select(*ATTENDANCE_COLUMNS), rejected=rejected)


def audit(classified: DataFrame, corrections: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per employee and month of the record's date: corrections, records
    corrected, clock-in changes and status changes, each compared with the
    record's state just before that correction."""
    valid = _status_ok(corrections)
    base = _record_state(classified, employees, shifts).select(
        "attendance_id",
        F.col("employee_id").alias("_r_emp"),
        F.col("att_date").alias("_r_date"),
        F.col("clock_in").alias("_r_in"),
        F.col("status").alias("_r_status"),
        "shift_start",
        "grace_minutes",
    )
    x = _ordered(valid).join(base, "attendance_id")
    deadline = E.shift_deadline("_r_date", "shift_start", "grace_minutes")
    prev_in = F.when(F.col("_rn") == 1, F.col("_r_in")).otherwise(F.col("_prev_in"))
    before_prev_in = F.when(F.col("_rn") == 2, F.col("_r_in")).otherwise(F.col("_prev2_in"))
    prev_status = F.when(F.col("_rn") == 1, F.col("_r_status")).otherwise(
        _status_after(F.col("_prev_status"), F.col("_prev_in"), before_prev_in, deadline)
    )
    x = x.withColumn("_in_changed", ~F.col("clock_in").eqNullSafe(prev_in)).withColumn(
        "_status_changed", ~F.col("status").eqNullSafe(prev_status)
    )
    return (
        x.withColumn("month", E.month_start("_r_date"))
        .groupBy(F.col("_r_emp").alias("employee_id"), "month")
        .agg(
            F.count(F.lit(1)).alias("corrections"),
            F.countDistinct("attendance_id").alias("records_corrected"),
            F.count_if("_in_changed").alias("clock_in_changes"),
            F.count_if("_status_changed").alias("status_changes"),
        )
    )
