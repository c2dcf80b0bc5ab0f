"""Schema integrity as table-scale checks, plus delete and re-key maintenance.

Parquet tables do not enforce keys, NOT NULL, CHECK or foreign keys, so the
schema's constraints are stated here as data and verified in bulk. Every check
returns violations as ``(table_name, rule, row_key, value)``; no rows means
valid. Checks filter first and only de-duplicate the (small) violation set;
uniqueness is a grouped count, pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclerk.functions import expressions as E
from timeclerk.sources.schemas import TABLES

CHECKED_TABLES = ("departments", "job_roles", "shifts", "holidays", "employees", "attendance")

# Columns that may not be NULL (attendance clocks, status and notes may be).
REQUIRED: dict[str, list[str]] = {
    **{t: [f.name for f in TABLES[t].fields] for t in ("departments", "job_roles", "shifts", "holidays", "employees")},
    "attendance": ["attendance_id", "employee_id", "att_date"],
}

# Primary and unique keys, each a list of columns.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "departments": [["department_id"], ["department_name"]],
    "job_roles": [["role_id"], ["role_name", "department_id"]],
    "shifts": [["shift_id"], ["shift_name"]],
    "holidays": [["holiday_date"]],
    "employees": [["employee_id"], ["email"], ["phone"]],
    "attendance": [["attendance_id"], ["employee_id", "att_date"]],
}

# Declared text lengths, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "departments": {"department_name": 100},
    "job_roles": {"role_name": 100},
    "shifts": {"shift_name": 100},
    "holidays": {"name": 100},
    "employees": {"first_name": 100, "last_name": 100, "email": 120, "phone": 20},
    "attendance": {"notes": 255},
}

# Allowed values of the two status columns, compared after trimming, ignoring case.
ENUMS: dict[str, tuple[str, tuple[str, ...]]] = {
    "employees": ("status", E.EMPLOYEE_STATUSES),
    "attendance": ("status", E.ATTENDANCE_CODES),
}

# (child table, column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("job_roles", "department_id", "departments", "department_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "role_id", "job_roles", "role_id"),
    ("employees", "shift_id", "shifts", "shift_id"),
    ("attendance", "employee_id", "employees", "employee_id"),
]

VIOLATION_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("table_name", "rule", "row_key", "value")]
)


def _text(c: str | F.Column) -> F.Column:
    """A key or value as text; dates render as yyyy-MM-dd."""
    return E.col(c).cast("string")


def _first_col(table: str) -> str:
    return TABLES[table].fields[0].name


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(df: DataFrame, table: str, rule: F.Column, row_key: F.Column, value: F.Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        rule.alias("rule"),
        row_key.alias("row_key"),
        value.cast("string").alias("value"),
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per input row and required column that is NULL."""
    frames = []
    for t in CHECKED_TABLES:
        cols = REQUIRED[t]
        rules = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols])
        x = tables[t].select(_text(_first_col(t)).alias("_k"), F.explode(rules).alias("_rule")).where(
            F.col("_rule").isNotNull()
        )
        frames.append(_violations(x, t, F.col("_rule"), F.col("_k"), F.lit(None)))
    return _union(frames).distinct()


def _normalised(c: str, dtype: T.DataType) -> F.Column:
    return F.lower(F.trim(F.col(c))) if isinstance(dtype, T.StringType) else _text(c)


def _key_text(c: str, dtype: T.DataType) -> F.Column:
    return _normalised(c, dtype)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per key value held by two or more rows (copies count separately).

    Each table is read once: every row is expanded into one (rule, key) pair
    per unique key (rows with a NULL key part give none for that key), and
    the pairs are counted together. The count is pre-aggregated in each task,
    so a value shared by a third of the rows costs one partial row per task.
    """
    frames = []
    for t in CHECKED_TABLES:
        types = {f.name: f.dataType for f in TABLES[t].fields}
        pairs = []
        for key in UNIQUE_KEYS[t]:
            parts = [_key_text(c, types[c]) for c in key]
            present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
            pairs.append(
                F.when(
                    present,
                    F.struct(F.lit("unique:" + "+".join(key)).alias("rule"), F.concat_ws("|", *parts).alias("row_key")),
                )
            )
        x = (
            tables[t]
            .select(F.explode(F.array(*pairs)).alias("_p"))
            .where(F.col("_p").isNotNull())
            .groupBy(F.col("_p.rule").alias("rule"), F.col("_p.row_key").alias("row_key"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
        )
        frames.append(_violations(x, t, F.col("rule"), F.col("row_key"), F.col("_n")))
    return _union(frames)


def check_salary_positive(employees: DataFrame) -> DataFrame:
    """Employees whose salary is zero or negative (NULL skipped)."""
    x = employees.where(F.col("salary") <= 0)
    return _violations(x, "employees", F.lit("check:salary>0"), _text("employee_id"), _text("salary"))


def check_enum(tables: dict[str, DataFrame]) -> DataFrame:
    """Status values outside their allowed sets; blank strings fail, NULL passes."""
    frames = []
    for t, (c, allowed) in ENUMS.items():
        ok = F.upper(F.trim(F.col(c))).isin(*[a.upper() for a in allowed])
        x = tables[t].where(F.col(c).isNotNull() & ~ok)
        frames.append(_violations(x, t, F.lit(f"enum:{c}"), _text(_first_col(t)), F.col(c)))
    return _union(frames).distinct()


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared length (in characters)."""
    frames = []
    for t, limits in LENGTH_LIMITS.items():
        for c, n in limits.items():
            x = tables[t].where(F.length(c) > n)
            frames.append(_violations(x, t, F.lit(f"length:{c}"), _text(_first_col(t)), F.length(c)))
    return _union(frames).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    frames = []
    for child, c, parent, key in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(key).alias(c)).where(F.col(c).isNotNull()).distinct()
        x = tables[child].where(F.col(c).isNotNull()).join(keys, c, "left_anti")
        frames.append(_violations(x, child, F.lit(f"fk:{c}"), _text(_first_col(child)), _text(c)))
    return _union(frames).distinct()


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, enum, length and salary rules together, one pass per table.

    Equals the union of ``check_not_null``, ``check_enum``, ``check_length``
    and ``check_salary_positive``.
    """
    frames = []
    for t in CHECKED_TABLES:
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit(f"not_null:{c}").alias("rule"), F.lit(None).cast("string").alias("value")))
            for c in REQUIRED[t]
        ]
        if t in ENUMS:
            c, allowed = ENUMS[t]
            ok = F.upper(F.trim(F.col(c))).isin(*[a.upper() for a in allowed])
            checks.append(
                F.when(F.col(c).isNotNull() & ~ok, F.struct(F.lit(f"enum:{c}").alias("rule"), F.col(c).alias("value")))
            )
        for c, n in LENGTH_LIMITS.get(t, {}).items():
            checks.append(
                F.when(
                    F.length(c) > n,
                    F.struct(F.lit(f"length:{c}").alias("rule"), F.length(c).cast("string").alias("value")),
                )
            )
        if t == "employees":
            checks.append(
                F.when(
                    F.col("salary") <= 0,
                    F.struct(F.lit("check:salary>0").alias("rule"), _text("salary").alias("value")),
                )
            )
        x = (
            tables[t]
            .select(_text(_first_col(t)).alias("_k"), F.explode(F.array(*checks)).alias("_v"))
            .where(F.col("_v").isNotNull())
        )
        frames.append(_violations(x, t, F.col("_v.rule"), F.col("_k"), F.col("_v.value")))
    return _union(frames)


def validate_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule above in one violation report.

    Row-local rules share one pass per table and keys another; foreign keys
    are anti-joins. Only the (small) violation set is de-duplicated.
    """
    return _union([row_rule_violations(tables), check_unique(tables), check_foreign_keys(tables)]).distinct()


def role_department_mismatch(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Employees whose (known) role belongs to another department."""
    r = roles.select("role_id", F.col("department_id").alias("role_department_id"))
    return (
        employees.select("employee_id", "department_id", "role_id")
        .join(r, "role_id")
        .where(F.col("department_id") != F.col("role_department_id"))
        .select("employee_id", "department_id", "role_id", "role_department_id")
    )


def duplicate_employee_days(attendance: DataFrame) -> DataFrame:
    """Employee-days held by two or more distinct attendance ids.

    Grouped per employee-day, whose size is bounded by the records one
    employee has on one date.
    """
    x = attendance.select("employee_id", "att_date", "attendance_id", "recorded_at").dropDuplicates(
        ["employee_id", "att_date", "attendance_id"]
    )
    agg = x.groupBy("employee_id", "att_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_list("attendance_id")).alias("attendance_ids"),
        F.min(F.struct("recorded_at", "attendance_id")).getField("attendance_id").alias("first_recorded_id"),
    )
    return agg.where(F.col("records") > 1)


@dataclass
class DeleteOutcome:
    report: DataFrame
    departments: DataFrame | None


@dataclass
class RestrictedDelete:
    """Outcome of ``delete_restrict``: the tables after the request (unchanged
    when blocked), the references found per requested key and child column,
    and whether the delete went ahead."""

    tables: dict[str, DataFrame]
    references: DataFrame
    deleted: bool


def _keys_frame(spark: SparkSession, keys, name: str, dtype: T.DataType) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast(dtype).alias(name)).distinct()
    return spark.createDataFrame([(k,) for k in keys], T.StructType([T.StructField(name, dtype)]))


def delete_restrict(spark: SparkSession, tables: dict[str, DataFrame], table: str, keys) -> RestrictedDelete:
    """Delete rows of ``table`` whose key is in ``keys`` (a list or a one-column
    DataFrame) unless a row of a child table still refers to one of them; then
    delete nothing. Children are every foreign key pointing at ``table``."""
    key = _first_col(table)
    dtype = dict((f.name, f.dataType) for f in TABLES[table].fields)[key]
    req = _keys_frame(spark, keys, key, dtype)
    frames = []
    for child, col, parent, pk in FOREIGN_KEYS:
        if parent != table:
            continue
        refs = (
            tables[child]
            .select(F.col(col).alias(key))
            .join(req, key, "left_semi")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("references"))
            .withColumn("child_table", F.lit(child))
            .withColumn("child_column", F.lit(col))
        )
        frames.append(refs)
    references = _union(frames) if frames else req.limit(0).withColumn("references", F.lit(0))
    blocked = references.limit(1).count() > 0
    out = dict(tables)
    if not blocked:
        out[table] = tables[table].join(req, key, "left_anti")
    return RestrictedDelete(tables=out, references=references, deleted=not blocked)


def delete_departments_restrict(
    spark: SparkSession, departments: DataFrame, roles: DataFrame, employees: DataFrame, ids: list[int]
) -> DeleteOutcome:
    """Delete ``ids`` from departments unless an employee or role refers to any
    of them; then nothing is deleted. ``departments`` is the new table, or
    None when blocked. The report counts references per requested id."""
    tables = {"departments": departments, "job_roles": roles, "employees": employees}
    outcome = delete_restrict(spark, tables, "departments", ids)
    refs = outcome.references.groupBy("department_id").agg(
        F.sum(F.when(F.col("child_table") == "employees", F.col("references")).otherwise(0)).alias("emp"),
        F.sum(F.when(F.col("child_table") == "job_roles", F.col("references")).otherwise(0)).alias("rol"),
    )
    req = spark.createDataFrame([(int(i),) for i in ids], "department_id bigint").distinct()
    report = req.join(refs, "department_id", "left").select(
        "department_id",
        F.coalesce("emp", F.lit(0)).cast("bigint").alias("referencing_employees"),
        F.coalesce("rol", F.lit(0)).cast("bigint").alias("referencing_roles"),
        F.lit(outcome.deleted).alias("deleted"),
    )
    return DeleteOutcome(report=report, departments=outcome.tables["departments"] if outcome.deleted else None)


def delete_employees_cascade(employees: DataFrame, attendance: DataFrame, doomed: F.Column):
    """Employees matching ``doomed`` removed together with all their attendance.

    Returns (employees, attendance). Attendance of unknown employees stays.
    """
    gone = employees.where(doomed).select("employee_id").distinct()
    return (
        employees.where(~F.coalesce(doomed, F.lit(False))),
        attendance.join(gone, "employee_id", "left_anti"),
    )


class KeyCollision(ValueError):
    """A re-key mapping would merge two departments."""


def rekey_cascade(tables: dict[str, DataFrame], table: str, mapping: dict[int, int]) -> dict[str, DataFrame]:
    """Change keys of ``table`` (old -> new) and every column referring to them.

    Raises ``KeyCollision`` before anything is produced when a new key equals
    a kept key or two old keys share a new one. Unmapped and orphan values stay.
    """
    key = _first_col(table)
    olds, news = list(mapping), list(mapping.values())
    if len(set(news)) != len(news):
        raise KeyCollision(f"two {table} rows would share a key: {mapping}")
    clash = tables[table].where(F.col(key).isin(*news) & ~F.col(key).isin(*olds))
    if clash.limit(1).count() > 0:
        raise KeyCollision(f"new keys collide with existing {table} rows: {mapping}")
    m = F.create_map(*[F.lit(int(x)).cast("bigint") for kv in mapping.items() for x in kv])

    def remap(df: DataFrame, col: str) -> DataFrame:
        return df.withColumn(col, F.coalesce(m[F.col(col)], F.col(col)))

    out = dict(tables)
    out[table] = remap(tables[table], key)
    for child, col, parent, _ in FOREIGN_KEYS:
        if parent == table and child in out:
            out[child] = remap(out[child], col)
    return out


def rekey_departments(
    departments: DataFrame, roles: DataFrame, employees: DataFrame, mapping: dict[int, int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rekey_cascade`` for departments: the department table, roles and employees."""
    out = rekey_cascade({"departments": departments, "job_roles": roles, "employees": employees}, "departments", mapping)
    return out["departments"], out["job_roles"], out["employees"]
