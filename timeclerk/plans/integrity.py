"""Integrity jobs: constraint checks and key maintenance with snapshot publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import integrity as I
from timeclerk.operators.tables import insert_ignore
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.storage import new_run_dir, publish_manifest, write_new
from timeclerk.sources.tables import read_table, read_written, table_path

RESTRICT_DELETE_IDS = [13, 14]
REKEY_MAPPING = {1: 101, 2: 102}


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Inputs(spark, data_dir)
    return {name: t[name] for name in I.CHECKED_TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_not_null(_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_unique(_tables(spark, data_dir))


def check_salary_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_salary_positive(Inputs(spark, data_dir)["employees"])


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_enum(_tables(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_length(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_foreign_keys(_tables(spark, data_dir))


def validate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every integrity rule in one report, written as a new snapshot."""
    report = I.validate_all(_tables(spark, data_dir))
    run = new_run_dir(spark, "validate_all_tables")
    path = write_new(report, f"{run}/violations.parquet")
    publish_manifest(spark, run, {"violations": path})
    return read_written(spark, path, ["table_name", "rule", "row_key", "value"])


def role_department_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return I.role_department_mismatch(t["employees"], t["job_roles"])


def delete_departments_restrict(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Delete departments all-or-nothing; publish the new table only when nothing blocks."""
    t = Inputs(spark, data_dir)
    outcome = I.delete_departments_restrict(
        spark, t["departments"], t["job_roles"], t["employees"], ids or RESTRICT_DELETE_IDS
    )
    if outcome.departments is not None:
        run = new_run_dir(spark, "delete_departments_restrict")
        path = write_new(outcome.departments, table_path(run, "departments"))
        publish_manifest(spark, run, {"departments": path})
    return outcome.report.select("department_id", "referencing_employees", "referencing_roles", "deleted")


def delete_employees_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove inactive employees and all their attendance as one snapshot."""
    t = Inputs(spark, data_dir)
    emp, att = t["employees"], t["attendance"]
    doomed = F.lower(F.trim("status")) == "inactive"
    new_emp, new_att = I.delete_employees_cascade(emp, att, doomed)
    run = new_run_dir(spark, "delete_employees_cascade")
    paths = {
        "employees": write_new(new_emp, table_path(run, "employees")),
        "attendance": write_new(new_att, table_path(run, "attendance")),
    }
    publish_manifest(spark, run, paths)
    before = {"employees": emp.count(), "attendance": att.count()}
    after = {n: read_table(spark, run, n).count() for n in ("employees", "attendance")}
    rows = [(n, before[n], before[n] - after[n], after[n]) for n in ("employees", "attendance")]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def rekey_departments_cascade(spark: SparkSession, data_dir: str, mapping: dict[int, int] | None = None) -> DataFrame:
    """Re-key departments and every reference to them as one snapshot."""
    t = Inputs(spark, data_dir)
    deps, roles, emps = I.rekey_departments(t["departments"], t["job_roles"], t["employees"], mapping or REKEY_MAPPING)
    run = new_run_dir(spark, "rekey_departments_cascade")
    paths = {
        "departments": write_new(deps, table_path(run, "departments")),
        "job_roles": write_new(roles, table_path(run, "job_roles")),
        "employees": write_new(emps, table_path(run, "employees")),
    }
    publish_manifest(spark, run, paths)
    out = [
        read_table(spark, run, "departments").select(F.lit("departments").alias("table_name"), F.col("department_id").alias("row_id"), "department_id"),
        read_table(spark, run, "job_roles").select(F.lit("job_roles").alias("table_name"), F.col("role_id").alias("row_id"), "department_id"),
        read_table(spark, run, "employees").select(F.lit("employees").alias("table_name"), F.col("employee_id").alias("row_id"), "department_id"),
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])


def insert_holidays_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a batch of holidays, keeping existing dates untouched.

    The batch used here is every holiday moved one calendar year later with
    its name upper-cased, standing in for next year's calendar.
    """
    hol = Inputs(spark, data_dir)["holidays"]
    batch = hol.select(F.add_months("holiday_date", 12).alias("holiday_date"), F.upper("name").alias("name"))
    out = insert_ignore(hol, batch, ["holiday_date"], ["name"])
    run = new_run_dir(spark, "insert_holidays_ignore")
    path = write_new(out, table_path(run, "holidays"))
    publish_manifest(spark, run, {"holidays": path})
    return read_table(spark, run, "holidays")
