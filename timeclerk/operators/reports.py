"""Monthly attendance reports.

Each report aggregates the attendance records first (map-side partial
aggregation, so a large department or a busy day never lands whole in one
task), and only then joins the per-employee or per-group result to names.
Month filters are written as date ranges so both bounds reach the Parquet
reader. Top-k reports keep ``limit`` next to ``orderBy`` so Spark plans a
per-partition top-k instead of a full sort.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.corrections import apply_corrections
from timeclerk.operators.lookups import broadcast_if_small
from timeclerk.operators.metrics import monthly_work_minutes

# Common multiple of every possible per-employee record count in one month
# (1..31): summing attended * (LCM / total) gives the mean of the per-employee
# presence ratios exactly, in whole numbers.
MONTH_RATIO_LCM = math.lcm(*range(1, 32))


def _status_counts(prefix: str = "days_", names: dict[str, str] | None = None) -> list[F.Column]:
    names = names or {"P": "present", "L": "late", "WFH": "wfh", "LEAVE": "leave", "A": "absent"}
    return [F.count_if(F.col("status") == code).alias(f"{prefix}{label}") for code, label in names.items()]


def _month(classified: DataFrame, year: int, month: int) -> DataFrame:
    first, nxt = E.month_bounds(year, month)
    return E.prune_months(classified, first, nxt).where(E.in_month("att_date", year, month))


def _names(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", E.full_name().alias("employee_name"))


def monthly_summary(
    classified: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    roles: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """Status counts of the month for every employee with a known department
    and role; employees without records get zeros."""
    counts = _month(classified, year, month).groupBy("employee_id").agg(*_status_counts())
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    role = broadcast_if_small(roles.select("role_id", "role_name"))
    count_cols = ["days_present", "days_late", "days_wfh", "days_leave", "days_absent"]
    out = (
        employees.join(dept, "department_id")
        .join(role, "role_id")
        .join(counts, "employee_id", "left")
        .select(
            "employee_id",
            E.full_name().alias("employee_name"),
            "department_name",
            "role_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in count_cols],
        )
    )
    return out.orderBy("department_name", "employee_name", "employee_id")


def late_arrivals(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, year: int, month: int, limit: int = 100
) -> DataFrame:
    """The month's late employee-days ranked by minutes past the end of grace."""
    s = broadcast_if_small(shifts.select("shift_id", "shift_start", "grace_minutes"))
    x = (
        _month(classified, year, month)
        .where(F.col("status") == "L")
        .join(employees.select("employee_id", "first_name", "last_name", "shift_id"), "employee_id")
        .join(s, "shift_id")
    )
    deadline = E.shift_deadline("att_date", "shift_start", "grace_minutes")
    out = x.select(
        "employee_id",
        E.full_name().alias("employee_name"),
        "att_date",
        E.clock_text("clock_in").alias("clock_in_time"),
        E.seconds_as_clock("shift_start").alias("shift_start"),
        "grace_minutes",
        E.minutes_late("clock_in", deadline).alias("minutes_late"),
    )
    return out.orderBy(
        F.col("minutes_late").desc_nulls_last(), F.col("att_date").desc(), F.col("employee_id").asc()
    ).limit(limit)


def absentees_on_date(
    classified: DataFrame, employees: DataFrame, departments: DataFrame, roles: DataFrame, day: date
) -> DataFrame:
    """Employees with a record marked A on ``day`` (a missing record is not an absence)."""
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    role = broadcast_if_small(roles.select("role_id", "role_name"))
    x = (
        classified.where((F.col("att_date") == F.lit(day)) & (F.col("status") == "A"))
        .select("employee_id", "att_date")
        .join(employees, "employee_id")
        .join(dept, "department_id")
        .join(role, "role_id")
    )
    return x.select(
        "att_date", "employee_id", E.full_name().alias("employee_name"), "department_name", "role_name"
    ).orderBy("department_name", "employee_name", "employee_id")


def monthly_work_hours_top(
    classified: DataFrame, employees: DataFrame, year: int, month: int, limit: int = 100
) -> DataFrame:
    """Employees ranked by attended hours in the month, zeros included."""
    m = monthly_work_minutes(employees, classified, year, month)
    out = _names(employees).join(m, "employee_id").select(
        "employee_id", "employee_name", E.round_ratio("work_minutes", F.lit(60)).alias("work_hours")
    )
    return out.orderBy(F.col("work_hours").desc(), F.col("employee_id").asc()).limit(limit)


def employee_month_stats(classified: DataFrame, year: int, month: int) -> DataFrame:
    """Per employee with records in the month: attended, total and minutes.

    ``mins`` sums minutes of attended records (0 for other statuses) and
    skips NULL minutes, so it is NULL only when every record is attended
    without both clocks.
    """
    m = E.whole_minutes("clock_in", "clock_out")
    attended = F.col("status").isin(*E.ATTENDED)
    return (
        _month(classified, year, month)
        .groupBy("employee_id")
        .agg(
            F.count_if(attended).alias("attended_days"),
            F.count(F.lit(1)).alias("total_days"),
            F.sum(F.when(attended, m).otherwise(F.lit(0))).alias("mins"),
        )
    )


def _mean_presence_and_hours() -> list[F.Column]:
    """Aggregates over per-employee stats: exact mean ratio (percent) and mean hours."""
    share = (
        (F.lit(MONTH_RATIO_LCM) - F.pmod(F.lit(MONTH_RATIO_LCM), F.col("total_days"))) / F.col("total_days")
    ).cast("long")
    weighted = (F.col("attended_days").cast("decimal(38,0)") * share).cast("decimal(38,0)")
    return [
        E.round_ratio(F.sum(weighted) * F.lit(100), F.count(F.lit(1)) * F.lit(MONTH_RATIO_LCM)).alias(
            "avg_presence_pct"
        ),
        E.round_ratio(F.sum("mins"), F.count("mins") * F.lit(60)).alias("avg_hours"),
    ]


def department_kpis(
    classified: DataFrame, employees: DataFrame, departments: DataFrame, year: int, month: int
) -> DataFrame:
    """Per department: unweighted mean of employee presence ratios (percent)
    and mean monthly hours, over employees with records in the month."""
    stats = employee_month_stats(classified, year, month)
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    x = stats.join(employees.select("employee_id", "department_id"), "employee_id").join(dept, "department_id")
    return x.groupBy("department_name").agg(*_mean_presence_and_hours()).orderBy("department_name")


def role_presence_kpis(
    classified: DataFrame, employees: DataFrame, roles: DataFrame, year: int, month: int
) -> DataFrame:
    """As ``department_kpis``, grouped by the employee's role."""
    stats = employee_month_stats(classified, year, month)
    role = broadcast_if_small(roles.select("role_id", "role_name"))
    x = stats.join(employees.select("employee_id", "role_id"), "employee_id").join(role, "role_id")
    return (
        x.groupBy("role_id", "role_name")
        .agg(F.count(F.lit(1)).alias("employees"), *_mean_presence_and_hours())
        .select("role_id", "role_name", "employees", "avg_presence_pct", "avg_hours")
        .orderBy("role_id")
    )


def low_presence(
    classified: DataFrame, employees: DataFrame, year: int, month: int, threshold: int = 80, limit: int = 100
) -> DataFrame:
    """Employees whose rounded presence percentage is below ``threshold``."""
    stats = employee_month_stats(classified, year, month)
    pct = E.round_ratio(F.col("attended_days") * F.lit(100), F.col("total_days"))
    out = (
        stats.join(_names(employees), "employee_id")
        .select("employee_id", "employee_name", "attended_days", "total_days", pct.alias("presence_pct"))
        .where(F.col("presence_pct") < F.lit(threshold))
    )
    return out.orderBy(F.col("presence_pct").asc(), F.col("employee_id").asc()).limit(limit)


_VIEW_COUNTS = {"P": "P_days", "L": "L_days", "WFH": "WFH_days", "LEAVE": "LEAVE_days", "A": "A_days"}
VIEW_COLUMNS = ["employee_id", "employee_name", "y", "m", *_VIEW_COUNTS.values(), "work_hours"]


def _month_view_aggs() -> list[F.Column]:
    m = E.whole_minutes("clock_in", "clock_out")
    attended = F.col("status").isin(*E.ATTENDED)
    return [F.count_if(F.col("status") == code).alias(name) for code, name in _VIEW_COUNTS.items()] + [
        F.sum(F.when(attended, m).otherwise(F.lit(0))).alias("_mins")
    ]


def attendance_month_view(classified: DataFrame, employees: DataFrame) -> DataFrame:
    """Status counts and hours per employee and calendar month, all history.

    An employee without records gets one row with NULL year and month, zero
    counts and 0.00 hours; a month whose attended records all lack a clock
    has NULL hours.
    """
    agg = (
        classified.withColumn("y", F.year("att_date"))
        .withColumn("m", F.month("att_date"))
        .groupBy("employee_id", "y", "m")
        .agg(*_month_view_aggs(), F.lit(True).alias("_has"))
    )
    x = _names(employees).join(agg, "employee_id", "left")
    hours = F.when(F.col("_has"), E.round_ratio("_mins", F.lit(60))).otherwise(F.lit(0).cast("decimal(20,2)"))
    return x.select(
        "employee_id",
        "employee_name",
        "y",
        "m",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _VIEW_COUNTS.values()],
        hours.alias("work_hours"),
    )


def month_view_changes(
    stored: DataFrame, classified: DataFrame, corrections: DataFrame, employees: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Rows of ``attendance_month_view`` that corrections change, with their new values.

    Only employee-months with a corrected record are computed again; the rest of
    ``classified`` is not aggregated. ``stored`` is the view as it stands.
    """
    months = classified.withColumn("_month", E.month_start("att_date"))
    touched = (
        months.join(corrections.select("attendance_id").distinct(), "attendance_id", "left_semi")
        .select("employee_id", "_month")
        .distinct()
    )
    records = months.join(touched, ["employee_id", "_month"], "left_semi").drop("_month")
    fixed = apply_corrections(records, corrections, employees, shifts).snapshot
    new = attendance_month_view(fixed, employees).where(F.col("y").isNotNull())
    return new.select(*VIEW_COLUMNS).subtract(stored.select(*VIEW_COLUMNS))


def attendance_month_slice(classified: DataFrame, employees: DataFrame, year: int, month: int) -> DataFrame:
    """One month of ``attendance_month_view`` by hours, without a limit.

    Filters the records by date range before aggregating, so only that
    month's files are read; employees without records that month are absent.
    """
    agg = _month(classified, year, month).groupBy("employee_id").agg(*_month_view_aggs())
    out = _names(employees).join(agg, "employee_id").select(
        "employee_id",
        "employee_name",
        F.lit(year).alias("y"),
        F.lit(month).alias("m"),
        *[F.col(c).cast("bigint").alias(c) for c in _VIEW_COUNTS.values()],
        E.round_ratio("_mins", F.lit(60)).alias("work_hours"),
    )
    return out.orderBy(F.col("work_hours").desc_nulls_last(), F.col("employee_id").asc())


def recorded_days_summary(classified: DataFrame, employees: DataFrame, year: int, month: int) -> DataFrame:
    """Recorded days (any status) and late days per employee in the month."""
    agg = (
        _month(classified, year, month)
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("total_days_present"),
            F.count_if(F.col("status") == "L").alias("total_days_late"),
        )
    )
    out = employees.select("employee_id", "first_name", "last_name").join(agg, "employee_id")
    return out.orderBy(F.col("total_days_present").desc(), F.col("employee_id").asc())


def daily_department_presence(
    classified: DataFrame, employees: DataFrame, departments: DataFrame, year: int, month: int
) -> DataFrame:
    """Per day and department: records by status and their total."""
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    x = (
        _month(classified, year, month)
        .select("employee_id", "att_date", "status")
        .join(employees.select("employee_id", "department_id"), "employee_id")
        .groupBy("att_date", "department_id")
        .agg(
            *_status_counts("", {"P": "present", "L": "late", "WFH": "wfh", "LEAVE": "on_leave", "A": "absent"}),
            F.count(F.lit(1)).alias("recorded"),
        )
        .join(dept, "department_id")
    )
    return x.select(
        "att_date", "department_name", "present", "late", "wfh", "on_leave", "absent", "recorded"
    ).orderBy("att_date", "department_name")


def late_arrivals_by_department(
    classified: DataFrame, employees: DataFrame, shifts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per department and month: late days, late employees and mean minutes late."""
    s = broadcast_if_small(shifts.select("shift_id", "shift_start", "grace_minutes"))
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    late = (
        classified.where(F.col("status") == "L")
        .join(employees.select("employee_id", "department_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .withColumn(
            "_late", E.minutes_late("clock_in", E.shift_deadline("att_date", "shift_start", "grace_minutes"))
        )
        .withColumn("month", E.month_start("att_date"))
    )
    agg = late.groupBy("department_id", "month").agg(
        F.count(F.lit(1)).alias("late_days"),
        F.countDistinct("employee_id").alias("late_employees"),
        F.avg(F.col("_late").cast("double")).alias("avg_minutes_late"),
    )
    return agg.join(dept, "department_id").select(
        "department_name", "month", "late_days", "late_employees", "avg_minutes_late"
    ).orderBy("department_name", "month")


def shift_lateness_profile(classified: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift and month: clocked arrivals, late share and mean offset from start."""
    s = broadcast_if_small(shifts.select("shift_id", "shift_name", "shift_start"))
    x = (
        classified.where(F.col("clock_in").isNotNull())
        .join(employees.select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .withColumn("month", E.month_start("att_date"))
        .withColumn("_off", E.whole_seconds(E.at_second_of_day("att_date", "shift_start"), "clock_in"))
    )
    agg = x.groupBy("shift_name", "month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("status") == "L").alias("late"),
        F.sum("_off").alias("_secs"),
    )
    return agg.select(
        "shift_name",
        "month",
        "arrivals",
        "late",
        E.round_ratio(F.col("late") * F.lit(100), "arrivals").alias("late_pct"),
        (F.col("_secs").cast("double") / F.col("arrivals") / F.lit(60.0)).alias("avg_minutes_past_start"),
    ).orderBy("shift_name", "month")


def department_month_hours(classified: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and month: total attended hours, employees and hours per head."""
    dept = broadcast_if_small(departments.select("department_id", "department_name"))
    x = (
        classified.where(
            F.col("status").isin(*E.ATTENDED) & F.col("clock_in").isNotNull() & F.col("clock_out").isNotNull()
        )
        .select("employee_id", "att_date", E.whole_minutes("clock_in", "clock_out").alias("_m"))
        .join(employees.select("employee_id", "department_id"), "employee_id")
        .withColumn("month", E.month_start("att_date"))
    )
    agg = x.groupBy("department_id", "month").agg(
        F.sum("_m").alias("_mins"), F.countDistinct("employee_id").alias("employees")
    )
    return agg.join(dept, "department_id").select(
        "department_name",
        "month",
        E.round_ratio("_mins", F.lit(60)).alias("total_hours"),
        "employees",
        E.round_ratio("_mins", F.col("employees") * F.lit(60)).alias("hours_per_employee"),
    ).orderBy("department_name", "month")


def headcount_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Active and inactive headcount and active payroll per department."""
    status = F.lower(F.trim("status"))
    active = status == "active"
    agg = employees.groupBy("department_id").agg(
        F.count_if(active).alias("active"),
        F.count_if(status == "inactive").alias("inactive"),
        F.sum(F.when(active & (F.col("salary") > 0), F.col("salary"))).alias("_pay"),
    )
    return (
        departments.select("department_id", "department_name")
        .join(agg, "department_id", "left")
        .select(
            "department_id",
            "department_name",
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.coalesce("inactive", F.lit(0)).cast("bigint").alias("inactive"),
            F.coalesce("_pay", F.lit(0)).cast("decimal(22,2)").alias("active_salary"),
        )
        .orderBy("department_id")
    )


def shift_coverage(
    classified: DataFrame, roster: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Per shift and working day: rostered employees and how many of them
    attended, were on leave, absent or had no record; coverage in percent.

    ``roster`` carries ``hire_date`` and ``status``. People count from the day they
    were hired; inactive ones up to their last record in the roster's range.
    """
    s = broadcast_if_small(shifts.select("shift_id", "shift_name"))
    rec = classified.select("employee_id", "att_date", "status", F.col("att_date").alias("_recorded"))
    staff = roster.select("employee_id", "att_date", "shift_id", "hire_date", F.lower(F.trim("status")).alias("_staff"))
    last = F.max("_recorded").over(Window.partitionBy("employee_id"))
    x = staff.join(rec, ["employee_id", "att_date"], "left").withColumn("_last", last)
    hired = F.coalesce(F.col("hire_date") <= F.col("att_date"), F.lit(True))
    left = F.coalesce(F.col("_staff") == "inactive", F.lit(False)) & ~F.coalesce(
        F.col("att_date") <= F.col("_last"), F.lit(False)
    )
    x = x.where(hired & ~left)
    agg = x.groupBy("shift_id", "att_date").agg(
        F.count(F.lit(1)).alias("rostered"),
        F.count_if(F.col("status").isin(*E.ATTENDED)).alias("attended"),
        F.count_if(F.col("status") == "LEAVE").alias("on_leave"),
        F.count_if(F.col("status") == "A").alias("absent"),
        F.count_if(F.col("status").isNull()).alias("no_record"),
    )
    return agg.join(s, "shift_id").select(
        "shift_id",
        "shift_name",
        "att_date",
        "rostered",
        "attended",
        "on_leave",
        "absent",
        "no_record",
        E.round_ratio(F.col("attended") * F.lit(100), "rostered").alias("coverage_pct"),
    ).orderBy("att_date", "shift_id")


def overtime_by_employee(classified: DataFrame, employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per employee and month: attended minutes beyond the scheduled shift length.

    The scheduled length wraps past midnight for overnight shifts. Only
    attended records with both clocks and a non-negative span count (a
    same-day default clock-out of an overnight shift is not a worked span).
    """
    s = broadcast_if_small(shifts.select("shift_id", "shift_start", "shift_end"))
    span = E.whole_minutes("clock_in", "clock_out")
    sched = F.pmod(F.col("shift_end") - F.col("shift_start"), F.lit(86400)) / F.lit(60)
    x = (
        classified.where(F.col("status").isin(*E.ATTENDED))
        .select("employee_id", "att_date", span.alias("_m"))
        .where(F.col("_m") >= 0)
        .join(employees.select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .withColumn("_sched", sched.cast("bigint"))
        .withColumn("month", E.month_start("att_date"))
    )
    agg = x.groupBy("employee_id", "month").agg(
        F.count(F.lit(1)).alias("worked_days"),
        F.sum("_m").alias("worked_minutes"),
        F.sum("_sched").alias("scheduled_minutes"),
        F.sum(F.greatest(F.lit(0).cast("bigint"), F.col("_m") - F.col("_sched"))).alias("overtime_minutes"),
    )
    return agg.select(
        "employee_id",
        "month",
        "worked_days",
        "worked_minutes",
        "scheduled_minutes",
        "overtime_minutes",
        E.round_ratio("overtime_minutes", F.lit(60)).alias("overtime_hours"),
    ).orderBy("employee_id", "month")
