"""SQL access for analysts: named views and scalar work-minute functions.

``register`` publishes the classified attendance, the employees and the
monthly view as temporary views, and defines two SQL functions:

* ``daily_work_minutes(employee_id, day)``: minutes of that employee's record
  on that day when it is P, L, WFH or LEAVE, else 0;
* ``monthly_work_minutes(employee_id, year, month)``: minutes over the
  month's P, L and WFH records, 0 if none.

Spark rewrites each function's correlated subquery into one aggregate and a
join, so a query calling it for every employee reads the records once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from timeclerk.operators.reports import attendance_month_view
from timeclerk.plans.inputs import Inputs

CLASSIFIED_VIEW = "attendance_classified"
EMPLOYEES_VIEW = "employees"
MONTH_VIEW = "v_attendance_month"

DAILY_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION daily_work_minutes(p_employee BIGINT, p_day DATE)
RETURNS BIGINT
RETURN (
  SELECT coalesce(sum(timestampdiff(MINUTE, clock_in, clock_out)), 0)
  FROM {CLASSIFIED_VIEW}
  WHERE employee_id = p_employee AND att_date = p_day AND status IN ('P', 'L', 'WFH', 'LEAVE')
)
"""

MONTHLY_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION monthly_work_minutes(p_employee BIGINT, p_year INT, p_month INT)
RETURNS BIGINT
RETURN (
  SELECT coalesce(sum(timestampdiff(MINUTE, clock_in, clock_out)), 0)
  FROM {CLASSIFIED_VIEW}
  WHERE employee_id = p_employee
    AND att_date >= make_date(p_year, p_month, 1)
    AND att_date < add_months(make_date(p_year, p_month, 1), 1)
    AND status IN ('P', 'L', 'WFH')
)
"""


def register(spark: SparkSession, data_dir: str) -> None:
    """Register the views and functions for the tables in ``data_dir``."""
    t = Inputs(spark, data_dir)
    t.classified.createOrReplaceTempView(CLASSIFIED_VIEW)
    t["employees"].createOrReplaceTempView(EMPLOYEES_VIEW)
    attendance_month_view(t.classified, t["employees"]).createOrReplaceTempView(MONTH_VIEW)
    spark.sql(DAILY_FUNCTION)
    spark.sql(MONTHLY_FUNCTION)
