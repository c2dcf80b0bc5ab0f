"""The SQL views and functions agree with the DataFrame operators."""

from timeclerk.operators import metrics as M
from timeclerk.plans import sql_surface
from timeclerk.plans.inputs import Inputs


def test_sql_functions_match_operators(spark, data_dir):
    sql_surface.register(spark, data_dir)
    t = Inputs(spark, data_dir)
    via_sql = {
        r.employee_id: r.m
        for r in spark.sql(
            "SELECT employee_id, monthly_work_minutes(employee_id, 2025, 7) AS m FROM employees"
        ).collect()
    }
    direct = {r.employee_id: r.work_minutes for r in M.monthly_work_minutes(t["employees"], t.classified, 2025, 7).collect()}
    assert via_sql == direct
    day = spark.sql(
        "SELECT employee_id, att_date, daily_work_minutes(employee_id, att_date) AS m "
        "FROM attendance_classified WHERE att_date = DATE'2025-07-01'"
    ).collect()
    pairs = spark.createDataFrame([(r.employee_id, r.att_date) for r in day], "employee_id bigint, att_date date")
    expected = {(r.employee_id, r.att_date): r.work_minutes for r in M.daily_work_minutes(pairs, t.classified).collect()}
    assert {(r.employee_id, r.att_date): r.m for r in day} == expected


def test_month_view_slice_by_sql(spark, data_dir):
    sql_surface.register(spark, data_dir)
    rows = spark.sql("SELECT * FROM v_attendance_month WHERE y = 2025 AND m = 7 ORDER BY work_hours DESC").collect()
    assert rows and all(r.y == 2025 and r.m == 7 for r in rows)
