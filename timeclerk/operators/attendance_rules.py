"""Attendance status rules: load-time classification, backfills and overrides.

The rules are written-record triggers expressed as one projection over a
whole table instead of a lookup per row:

* a NULL status is inferred from the clock-in against the employee's shift
  deadline (``A`` without a clock-in, ``L`` when strictly later, else ``P``);
* a NULL clock-out of an attended record (P, L, WFH) becomes the shift end on
  the record's own date.

Every operator joins attendance to ``employee_shifts`` on ``employee_id``.
The load first drops re-sent copies with a pre-aggregated ``distinct``; at
scale the fact table is then shuffled once more, by the join, and the
per-day ranking that follows reuses the join's ``employee_id`` partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import employee_shifts
from timeclerk.sources.schemas import ATTENDANCE_COLUMNS

SHIFT_COLUMNS = ["shift_start", "shift_end", "grace_minutes", "shift_known", "employee_known"]


@dataclass
class LoadResult:
    """Kept (classified) records and rejected ones with their reasons."""

    kept: DataFrame
    rejected: DataFrame


def with_shift(att: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Attach the employee's current shift; unknown employees keep NULL bounds."""
    es = employee_shifts(employees, shifts).drop("shift_id")
    out = att.join(es, "employee_id", "left")
    return out.withColumn("employee_known", F.coalesce("employee_known", F.lit(False))).withColumn(
        "shift_known", F.coalesce("shift_known", F.lit(False))
    )


def _deadline() -> F.Column:
    return E.shift_deadline("att_date", "shift_start", "grace_minutes")


def distinct_records(att: DataFrame) -> DataFrame:
    """Drop re-sent copies (same ``attendance_id``, identical values).

    Copies are identical rows, so a plain ``distinct`` suffices. It runs
    before anything else: its partial aggregation collapses copies inside
    each input task before the shuffle, so even a record re-sent millions of
    times reaches the next stage at most once per task.
    """
    return att.distinct()


def classify_status(att: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Raw records with the status trimmed, upper-cased and, when NULL, inferred.

    One row per distinct ``attendance_id``; invalid codes stay as cleaned.
    Adds the shift columns used by the later rules.
    """
    x = with_shift(distinct_records(att), employees, shifts)
    status = E.clean_code("status")
    return x.withColumn("status", F.coalesce(status, E.infer_status("clock_in", _deadline())))


def fill_clock_out(classified: DataFrame) -> DataFrame:
    """Default a NULL clock-out of an attended record to the shift end that day."""
    return classified.withColumn(
        "clock_out", E.default_clock_out("clock_out", "status", "att_date", "shift_end")
    )


def flag_attendance(att: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Distinct raw records with the shift attached and validation flags.

    ``_kept`` marks the record each employee-day keeps: the earliest
    ``recorded_at`` (ties: lowest id) among records that pass validation.
    """
    # Copies go first (pre-aggregated per task); the per-day window then
    # reuses the shift join's employee_id partitioning when the join shuffles.
    # After copies are gone, a window group is one employee's records of one
    # day.
    return flag_records(with_shift(distinct_records(att), employees, shifts))


def flag_records(x: DataFrame) -> DataFrame:
    """``flag_attendance`` for distinct records that have ``SHIFT_COLUMNS`` already."""
    status = E.clean_code("status")
    bad_status = ~E.valid_attendance_code(status)
    unknown = ~F.col("employee_known")
    long_notes = F.coalesce(F.length("notes") > E.NOTES_MAX_LENGTH, F.lit(False))
    eligible = ~(bad_status | unknown | long_notes)
    day = Window.partitionBy("employee_id", "att_date")
    first_ok = F.min(F.when(eligible, F.struct("recorded_at", "attendance_id"))).over(day)
    x = x.withColumn("_first_ok", first_ok["attendance_id"])
    return (
        x.withColumn("_status", status)
        .withColumn("_bad_status", bad_status)
        .withColumn("_unknown", unknown)
        .withColumn("_long_notes", long_notes)
        .withColumn("_eligible", eligible)
        .withColumn("_kept", eligible & (F.col("attendance_id") == F.col("_first_ok")))
    )


def decided_records(flagged: DataFrame, *more_columns: str) -> DataFrame:
    """All records as received, with ``kept``, every ``reasons`` against keeping them, and
    the ``final_status`` and ``final_clock_out`` that they have if kept."""
    reasons = F.filter(
        F.array(
            F.when(F.col("_bad_status"), F.lit("bad_status")),
            F.when(F.col("_unknown"), F.lit("unknown_employee")),
            F.when(F.col("_long_notes"), F.lit("notes_too_long")),
            F.when(F.col("_eligible") & ~F.col("_kept"), F.lit("duplicate_day")),
        ),
        lambda r: r.isNotNull(),
    )
    status = F.coalesce("_status", E.infer_status("clock_in", _deadline()))
    return flagged.withColumn("final_status", status).select(
        *ATTENDANCE_COLUMNS,
        F.col("_kept").alias("kept"),
        reasons.alias("reasons"),
        "final_status",
        E.default_clock_out("clock_out", "final_status", "att_date", "shift_end").alias("final_clock_out"),
        *more_columns,
    )


def kept_records(flagged: DataFrame, *more_columns: str) -> DataFrame:
    """Kept records with the cleaned or inferred status and default clock-out,
    and ``more_columns`` of ``flagged``."""
    final = {"status": "final_status", "clock_out": "final_clock_out"}
    kept = decided_records(flagged.where("_kept"), *more_columns)
    return kept.select(*[F.col(final.get(c, c)).alias(c) for c in ATTENDANCE_COLUMNS], *more_columns)


def rejected_records(flagged: DataFrame) -> DataFrame:
    """Records not kept, as received, with every reason that applies."""
    return decided_records(flagged.where(~F.col("_kept"))).select(*ATTENDANCE_COLUMNS, "reasons")


def load_attendance(att: DataFrame, employees: DataFrame, shifts: DataFrame) -> LoadResult:
    """Validate, de-duplicate and classify raw attendance records.

    Rejected: a status that is not NULL or an allowed code after cleaning
    (``bad_status``), an employee not in ``employees`` (``unknown_employee``),
    notes over 255 characters (``notes_too_long``), and every record of an
    employee-day other than the earliest-recorded valid one
    (``duplicate_day``; ties go to the lowest id). Kept records get the
    cleaned or inferred status and the default clock-out.
    """
    flagged = flag_attendance(att, employees, shifts)
    return LoadResult(kept=kept_records(flagged), rejected=rejected_records(flagged))


def recompute_status(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, preserve: tuple[str, ...] = ()
) -> DataFrame:
    """Backfill: infer every status again from the clock-in and current shift.

    Statuses in ``preserve`` (e.g. WFH, LEAVE) are left as they are; all
    others, supplied ones included, are replaced. Then a NULL clock-out of a
    P or L record becomes the shift end; existing clock-outs are kept.
    Idempotent.
    """
    x = with_shift(classified.select(*ATTENDANCE_COLUMNS), employees, shifts)
    keep = F.col("status").isin(*preserve) if preserve else F.lit(False)
    new_status = F.when(keep, F.col("status")).otherwise(E.infer_status("clock_in", _deadline()))
    x = x.withColumn("_keep", keep).withColumn("status", new_status)
    fill = ~F.col("_keep") & F.col("status").isin("P", "L")
    x = x.withColumn(
        "clock_out",
        F.coalesce("clock_out", F.when(fill, E.at_second_of_day("att_date", "shift_end"))),
    )
    return x.select(*ATTENDANCE_COLUMNS)


def override_status(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, start, end, status: str
) -> DataFrame:
    """Set ``status`` on every record dated ``start``..``end`` inclusive, then
    default the clock-out of those records (when the new status is attended)."""
    x = with_shift(classified.select(*ATTENDANCE_COLUMNS), employees, shifts)
    hit = F.col("att_date").between(F.lit(start), F.lit(end))
    x = x.withColumn("_hit", hit).withColumn(
        "status", F.when(hit, F.lit(status)).otherwise(F.col("status"))
    )
    x = x.withColumn(
        "clock_out",
        F.when(F.col("_hit"), E.default_clock_out("clock_out", "status", "att_date", "shift_end")).otherwise(
            F.col("clock_out")
        ),
    )
    return x.select(*ATTENDANCE_COLUMNS)
