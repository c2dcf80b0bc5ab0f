"""Column expressions shared by every job.

Everything here builds plain Spark ``Column`` objects, so the rules run inside
whole-stage code generation and never leave the JVM. Clock values are
``timestamp_ntz`` (wall-clock, no zone); shift bounds are whole seconds after
midnight.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attendance status codes the schema allows: present, late, absent,
# work from home, paid leave.
ATTENDANCE_CODES = ("P", "L", "A", "WFH", "LEAVE")
# Statuses that count as attended (presence numerator, monthly minutes,
# default clock-out).
ATTENDED = ("P", "L", "WFH")
# Statuses whose clocks count towards the daily work minutes (leave included).
DAILY_MINUTE_CODES = ("P", "L", "WFH", "LEAVE")
# Employee status values, in their canonical spelling.
EMPLOYEE_STATUSES = ("Active", "Inactive")
# Longest free-text note the attendance schema accepts, in characters.
NOTES_MAX_LENGTH = 255


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """Status code as compared and stored: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def valid_attendance_code(c: str | Column) -> Column:
    """True when an already cleaned code is NULL or one of the allowed codes."""
    c = col(c)
    return c.isNull() | c.isin(*ATTENDANCE_CODES)


def at_second_of_day(day: str | Column, seconds: str | Column) -> Column:
    """Midnight of ``day`` plus ``seconds``, as ``timestamp_ntz``; no wrap at 24h."""
    return F.timestamp_add("SECOND", col(seconds), col(day).cast("timestamp_ntz"))


def shift_deadline(day: str | Column, shift_start: str | Column, grace_minutes: str | Column) -> Column:
    """Latest clock-in that is still on time: day + shift start + grace."""
    return at_second_of_day(day, col(shift_start) + col(grace_minutes) * F.lit(60))


def infer_status(clock_in: str | Column, deadline: str | Column) -> Column:
    """A without a clock-in, L when strictly after the deadline, else P.

    A NULL deadline (unknown employee or shift) never yields L.
    """
    clock_in, deadline = col(clock_in), col(deadline)
    return (
        F.when(clock_in.isNull(), F.lit("A"))
        .when(clock_in > deadline, F.lit("L"))
        .otherwise(F.lit("P"))
    )


def default_clock_out(
    clock_out: str | Column, status: str | Column, day: str | Column, shift_end: str | Column
) -> Column:
    """Fill a missing clock-out with the shift end on the record's own date.

    Applies only to attended statuses. The shift end is not moved to the next
    day, so an overnight shift can end before it starts.
    """
    return F.coalesce(
        col(clock_out),
        F.when(col(status).isin(*ATTENDED), at_second_of_day(day, shift_end)),
    )


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (bigint)."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def minutes_late(clock_in: str | Column, deadline: str | Column) -> Column:
    """Minutes past the end of grace, at least 0; NULL without a clock-in."""
    clock_in = col(clock_in)
    return F.when(
        clock_in.isNotNull(), F.greatest(F.lit(0).cast("bigint"), whole_minutes(deadline, clock_in))
    )


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_start(day: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col(day), "month")


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """First day of the month and first day of the next month."""
    first = date(year, month, 1)
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def in_half_open(day: str | Column, start: date, end_exclusive: date) -> Column:
    """Date range test written as two comparisons, so both bounds reach the
    Parquet reader as pushed filters (``year()``/``month()`` would not)."""
    day = col(day)
    return (day >= F.lit(start)) & (day < F.lit(end_exclusive))


def prune_months(df, start: date, end_exclusive: date, column: str = "att_month"):
    """Add a filter on the month partition column, when ``df`` has one, that
    matches the date range [start, end_exclusive); Spark then lists only those
    month folders. Without the column ``df`` is returned unchanged."""
    if column not in df.columns:
        return df
    first = date(start.year, start.month, 1)
    return df.where((F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(end_exclusive)))


def in_month(day: str | Column, year: int, month: int) -> Column:
    first, nxt = month_bounds(year, month)
    return in_half_open(day, first, nxt)


def seconds_as_clock(seconds: str | Column) -> Column:
    """Seconds after midnight as 'HH:mm:ss' text (hours may exceed 23); NULL for NULL."""
    s = col(seconds)
    text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
    return F.when(s.isNotNull(), text)


def round_ratio(numer: str | Column, denom: str | Column, scale: int = 2, precision: int = 20) -> Column:
    """``numer / denom`` rounded half away from zero, exactly, as a decimal.

    Works on whole numbers in ``decimal(38,0)``: ``floor((2 * 10^scale * |n| + d)
    / 2d)`` with the sign of ``n`` put back, so neither binary floating point nor
    intermediate decimal rounding is involved. A zero or NULL ``denom`` (or a
    NULL ``numer``) gives NULL.
    """
    n = col(numer).cast("decimal(38,0)")
    d = F.when(col(denom) > 0, col(denom)).cast("decimal(38,0)")
    unit = 10**scale
    top = (F.abs(n) * F.lit(2 * unit) + d).cast("decimal(38,0)")
    bottom = (d * F.lit(2)).cast("decimal(38,0)")
    # Exact integral quotient: subtract the remainder before dividing.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    scaled = F.signum(n).cast("decimal(38,0)") * quotient
    return (scaled / F.lit(unit)).cast(f"decimal({precision},{scale})")


def clock_text(ts: str | Column) -> Column:
    """Time of day of a ``timestamp_ntz`` as 'HH:mm:ss', independent of the
    session time zone; NULL for NULL."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def hour_start(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, without a zone round trip."""
    ts = col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
