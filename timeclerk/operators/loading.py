"""Validated loads of the lookup tables and the employee table.

Every rule yields a reason; a row is published only when it has none, and
rejected rows keep all their reasons for the quarantine. Shared keys reject
every sharer. They are found with a grouped count (pre-aggregated per task,
so a value shared by a third of the rows costs one partial row per task) and
the set of shared values is joined back, broadcast when its size allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.lookups import broadcast_if_small
from timeclerk.sources.schemas import TABLES

# Longest allowed text, in characters, per table and column.
NAME_LIMITS = {
    "departments": {"department_name": 100},
    "job_roles": {"role_name": 100},
    "shifts": {"shift_name": 100},
    "holidays": {"name": 100},
}
EMPLOYEE_LIMITS = {"first_name": 100, "last_name": 100, "email": 120, "phone": 20}

# Keys whose values must not repeat, per lookup table. Names compare trimmed
# and ignoring case.
LOOKUP_KEYS = {
    "departments": [["department_id"], ["department_name"]],
    "job_roles": [["role_id"], ["role_name", "department_id"]],
    "shifts": [["shift_id"], ["shift_name"]],
    "holidays": [["holiday_date"]],
}


NO_KEY_SPREAD = 64


@dataclass
class Loaded:
    kept: DataFrame
    rejected: DataFrame


def _norm(df: DataFrame, c: str) -> F.Column:
    is_text = dict(df.dtypes)[c] == "string"
    return F.lower(F.trim(F.col(c))) if is_text else F.col(c)


def flag_shared(
    df: DataFrame, key: list[str], reason: str, normalise: bool = True, others: DataFrame | None = None
) -> DataFrame:
    """Add a boolean column ``reason``: the row's key value (NULL parts never
    match) is held by more than one row of ``df`` and ``others`` together.

    Rows without a key value take part in the join under one of ``NO_KEY_SPREAD``
    further keys, so that they don't all go to one task.
    """
    parts = [(_norm(df, c) if normalise else F.col(c)).alias(f"_k{i}") for i, c in enumerate(key)]
    names = [f"_k{i}" for i in range(len(key))]
    keyed = df.select("*", *parts)
    not_null = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    held = keyed.select(*names)
    if others is not None:
        held = held.unionByName(others.select(*parts))
    shared = (
        held.where(not_null)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*names, F.lit(True).alias(reason))
    )
    spread = F.lit(1) + F.pmod(F.xxhash64(*df.columns), F.lit(NO_KEY_SPREAD))
    keyed = keyed.withColumn("_spread", F.when(not_null, F.lit(0)).otherwise(spread).cast("bigint"))
    shared = shared.withColumn("_spread", F.lit(0).cast("bigint"))
    out = keyed.join(broadcast_if_small(shared), [*names, "_spread"], "left")
    return out.withColumn(reason, F.coalesce(F.col(reason), F.lit(False))).drop(*names, "_spread")


def _split(df: DataFrame, reasons: list[str], columns: list[str]) -> Loaded:
    why = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in reasons]), lambda x: x.isNotNull())
    flagged = df.withColumn("reasons", why)
    ok = F.size("reasons") == 0
    return Loaded(
        kept=flagged.where(ok).select(*columns),
        rejected=flagged.where(~ok).select(*columns, "reasons"),
    )


def _any_null(columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def load_lookup(name: str, df: DataFrame, departments: DataFrame | None = None) -> Loaded:
    """Validate one lookup table. Job roles need the loaded ``departments``: a role
    of a rejected department is rejected too."""
    columns = [f.name for f in TABLES[name].fields]
    x = df.withColumn("null_column", _any_null(columns))
    reasons = ["null_column"]
    for key in LOOKUP_KEYS[name]:
        r = "duplicate_" + "_".join(key)
        x = flag_shared(x, key, r)
        reasons.append(r)
    for c, n in NAME_LIMITS[name].items():
        x = x.withColumn(f"too_long_{c}", F.coalesce(F.length(c) > n, F.lit(False)))
        reasons.append(f"too_long_{c}")
    if name == "shifts":
        x = x.withColumn("negative_grace", F.coalesce(F.col("grace_minutes") < 0, F.lit(False)))
        reasons.append("negative_grace")
    if name == "job_roles":
        known = departments.select("department_id").where(F.col("department_id").isNotNull()).distinct()
        known = broadcast_if_small(known.withColumn("_dept_ok", F.lit(True)))
        x = x.join(known, "department_id", "left").withColumn(
            "unknown_department", F.col("department_id").isNotNull() & F.col("_dept_ok").isNull()
        )
        reasons.append("unknown_department")
    return _split(x, reasons, columns)


def load_employees(
    employees: DataFrame, departments: DataFrame, roles: DataFrame, shifts: DataFrame
) -> Loaded:
    """Validate employees and canonicalise status to 'Active' or 'Inactive'."""
    columns = [f.name for f in TABLES["employees"].fields]
    status = F.lower(F.trim("status"))
    x = employees.withColumn("bad_status", F.col("status").isNotNull() & ~status.isin("active", "inactive"))
    x, reasons = _flag_staff(x, columns, departments, roles, shifts)
    canonical = F.when(status == "active", F.lit(E.EMPLOYEE_STATUSES[0])).when(
        status == "inactive", F.lit(E.EMPLOYEE_STATUSES[1])
    )
    x = x.withColumn("status", F.coalesce(canonical, F.col("status")))
    return _split(x, ["bad_status", *reasons], columns)


def check_hires(
    hires: DataFrame, employees: DataFrame, departments: DataFrame, roles: DataFrame, shifts: DataFrame
) -> Loaded:
    """Validate new hires against every rule of the employee table.

    ``hires`` has the columns that the batch supplies, none of which may be NULL. An
    email or phone that an employee or another hire has rejects every hire with it.
    """
    supplied = [f.name for f in TABLES["employees"].fields if f.name in hires.columns]
    x, reasons = _flag_staff(hires, supplied, departments, roles, shifts, employees)
    return _split(x, reasons, hires.columns)


def _flag_staff(
    x: DataFrame,
    required: list[str],
    departments: DataFrame,
    roles: DataFrame,
    shifts: DataFrame,
    others: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """``x`` with a flag for each rule that people's rows must keep, and the flags' names."""
    x = x.withColumn("null_column", _any_null(required))
    reasons = ["null_column"]
    x = x.withColumn("salary_not_positive", F.coalesce(F.col("salary") <= 0, F.lit(False)))
    reasons.append("salary_not_positive")
    for c, n in EMPLOYEE_LIMITS.items():
        x = x.withColumn(f"too_long_{c}", F.coalesce(F.length(c) > n, F.lit(False)))
        reasons.append(f"too_long_{c}")
    for col, parent in (("department_id", departments), ("role_id", roles), ("shift_id", shifts)):
        ok = f"_{col}_ok"
        known = broadcast_if_small(
            parent.select(col).where(F.col(col).isNotNull()).distinct().withColumn(ok, F.lit(True))
        )
        x = x.join(known, col, "left").withColumn(f"unknown_{col}", F.col(col).isNotNull() & F.col(ok).isNull())
        reasons.append(f"unknown_{col}")
    x = flag_shared(x, ["email"], "shared_email", others=others)
    x = flag_shared(x, ["phone"], "shared_phone", normalise=False, others=others)
    return x, [*reasons, "shared_email", "shared_phone"]
