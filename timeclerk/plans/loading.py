"""Load jobs for the master tables: lookups and employees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import loading as L
from timeclerk.operators.ids import assign_ids_by_range, by_range, next_id
from timeclerk.operators.tables import rows_to_insert
from timeclerk.plans.inputs import Inputs
from timeclerk.sources.storage import new_run_dir, publish_manifest, write_new
from timeclerk.sources.schemas import TABLES
from timeclerk.sources.tables import read_table, read_written, table_path

LOOKUP_TABLES = ("departments", "job_roles", "shifts", "holidays")


def load_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the four lookup tables; one count row per table."""
    t = Inputs(spark, data_dir)
    run = new_run_dir(spark, "load_lookup_tables")
    paths = {}
    for name in LOOKUP_TABLES:
        # Departments are written before the roles that name them.
        written = read_table(spark, run, "departments") if name == "job_roles" else None
        loaded = L.load_lookup(name, t[name], written)
        paths[name] = write_new(loaded.kept.coalesce(1), table_path(run, name))
        paths[f"quarantine/{name}"] = write_new(loaded.rejected.coalesce(1), f"{run}/quarantine/{name}.parquet")
    publish_manifest(spark, run, paths)
    counts = [
        t[name]
        .agg(F.count(F.lit(1)).alias("rows_read"))
        .withColumn("table_name", F.lit(name))
        .join(
            read_table(spark, run, name).agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name)),
            "table_name",
        )
        .select(
            "table_name",
            "rows_read",
            "rows_written",
            (F.col("rows_read") - F.col("rows_written")).alias("rows_rejected"),
        )
        for name in LOOKUP_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def hire_employees(spark: SparkSession, data_dir: str, hires: DataFrame, order_by: list[str], folder: str | None = None) -> DataFrame:
    """Append the valid ones of ``hires`` to the employee table; returns the new rows.

    Columns that ``hires`` lacks take their schema defaults. New ids continue after the
    largest employee id, in ``order_by`` order (columns of ``hires``). ``folder`` holds the
    published employee table to append to; where none is given, the employees of
    ``data_dir`` are published first. Rejected hires are quarantined with every failed rule.
    """
    t = Inputs(spark, data_dir)
    run = new_run_dir(spark, "hire_employees")
    employees = read_table(spark, folder, "employees") if folder else t["employees"]
    if not folder:
        folder = run
        write_new(employees, table_path(run, "employees"))
    checked = L.check_hires(hires, employees, t["departments"], t["job_roles"], t["shifts"])
    write_new(checked.rejected, f"{run}/quarantine/hires.parquet")
    accepted = read_written(spark, write_new(by_range(checked.kept, "_range", order_by), f"{run}/accepted.parquet"))
    numbered = assign_ids_by_range(accepted, "employee_id", next_id(employees, "employee_id"), "_range", order_by)
    new = read_written(spark, write_new(rows_to_insert(TABLES["employees"], numbered, "employees"), f"{run}/hired.parquet"))
    new.write.mode("append").parquet(table_path(folder, "employees"))
    return new


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate employees, publish the valid ones and quarantine the rest."""
    t = Inputs(spark, data_dir)
    loaded = L.load_employees(t["employees"], t["departments"], t["job_roles"], t["shifts"])
    run = new_run_dir(spark, "load_employees")
    paths = {
        "employees": write_new(loaded.kept, table_path(run, "employees")),
        "quarantine": write_new(loaded.rejected, f"{run}/quarantine/employees.parquet"),
    }
    publish_manifest(spark, run, paths)
    return read_table(spark, run, "employees")
