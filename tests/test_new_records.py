"""Shift history, days known from punches only, and new hires, on hand-made rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from timeclerk.operators import missing_days, shift_history
from timeclerk.plans.inputs import Inputs
from timeclerk.operators.ids import assign_ids_by_range, by_range
from timeclerk.operators.loading import load_lookup
from timeclerk.plans import attendance, loading
from timeclerk.sources.schemas import TABLES
from timeclerk.sources.tables import read_table

HOUR = 3600


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def employee(employee_id, shift_id, **changes):
    row = dict(
        employee_id=employee_id, first_name="Ann", last_name="Lee", email=f"e{employee_id}@x.org", phone=f"{employee_id}",
        department_id=1, role_id=1, shift_id=shift_id, hire_date=date(2020, 1, 1), salary=Decimal(10), status="Active",
    )
    return tuple({**row, **changes}.values())


SHIFTS = [(1, "early", 6 * HOUR, 14 * HOUR, 10), (2, "late", 14 * HOUR, 22 * HOUR, 0), (3, "night", 22 * HOUR, 6 * HOUR, 5)]


def test_shift_of_the_day(spark):
    """Overlaps, gaps, equal starts, days before any period and unknown shifts."""
    day = [date(2025, 3, d) for d in range(32) if d]
    periods = [
        (1, 1, 1, day[0], day[9]),
        (2, 1, 2, day[5], day[7]),  # overlaps the one before
        (3, 1, 3, day[19], None),
        (4, 1, 9, day[24], None),  # no such shift
        (5, 2, 1, day[0], None),
        (6, 2, 2, day[0], None),  # the same start: the higher id counts
        (7, 2, 2, day[0], None),
        (8, 77, 1, day[0], None),  # no such employee
    ]
    expected = {(1, 1): 1, (1, 6): 2, (1, 8): 2, (1, 9): 1, (1, 15): 2, (1, 20): 3, (1, 25): 9, (2, 3): 2, (3, 3): 1}
    records = [
        (i, who, day[d - 1], datetime(2025, 3, d, 13), None, None, None, datetime(2025, 3, d, 20))
        for i, (who, d) in enumerate(expected)
    ]
    load = shift_history.load_by_shift_history(
        table(spark, "attendance", records + records[:2]),
        table(spark, "employees", [employee(1, 2), employee(2, 1), employee(3, 1)]),
        table(spark, "shifts", SHIFTS),
        table(spark, "shift_assignments", periods),
    )
    rows = {(r.employee_id, r.att_date.day): r for r in load.kept.collect()}
    assert {key: r.shift_id for key, r in rows.items()} == expected
    ends = {1: 14, 2: 22, 3: 6}
    for key, r in rows.items():
        assert r.status == ("L" if r.shift_id == 1 else "P")
        assert r.clock_out == (datetime(2025, 3, key[1], ends[r.shift_id]) if r.shift_id in ends else None)


def test_night_work_counts_for_the_day_it_began(spark):
    def punch(i, who, ts, direction):
        return (i, who, "door", ts, direction, ts)

    evening, morning = datetime(2025, 3, 4, 22, 6), datetime(2025, 3, 5, 6, 1)
    punches = [
        punch(1, 1, evening, "IN"),
        punch(2, 1, morning, "OUT"),
        punch(3, 1, datetime(2025, 3, 5, 15, 59, 59), "OUT"),  # still the day before
        punch(4, 2, datetime(2025, 3, 4, 5), "IN"),  # never leaves
        punch(5, 2, datetime(2025, 3, 6, 9), "OUT"),  # never comes
        punch(6, 3, evening, "IN"),  # has a record
        punch(7, 4, evening, "IN"),  # no known shift
    ]
    recorded = table(spark, "attendance", [(41, 3, date(2025, 3, 4), None, None, "LEAVE", None, evening)])
    staff = table(spark, "employees", [employee(1, 3), employee(2, 1), employee(3, 3), employee(4, 9)])
    new = missing_days.missing_day_records(table(spark, "clock_punches", punches), recorded, staff, table(spark, "shifts", SHIFTS))
    found = [(r.attendance_id, r.employee_id, r.att_date, r.clock_in, r.clock_out, r.status) for r in new.orderBy("attendance_id").collect()]
    assert found == [
        (42, 1, date(2025, 3, 4), evening, datetime(2025, 3, 5, 15, 59, 59), "L"),
        (43, 2, date(2025, 3, 4), datetime(2025, 3, 4, 5), datetime(2025, 3, 4, 14), "P"),
    ]


def test_missing_days_are_added_once(spark, data_dir):
    folder = attendance.publish_ingest(spark, data_dir)
    before = read_table(spark, folder, "attendance").count()
    spark.conf.set("timeclerk.attendance.snapshot", folder)
    try:
        added = attendance.import_missing_days_from_punches(spark, data_dir).count()
        assert added > 0
        assert attendance.import_missing_days_from_punches(spark, data_dir).count() == 0
    finally:
        spark.conf.unset("timeclerk.attendance.snapshot")
    assert read_table(spark, folder, "attendance").count() == before + added


def test_missing_days_need_few_columns_of_the_punches(spark, data_dir):
    t = Inputs(spark, data_dir)
    found = [
        missing_days.missing_days(punches, t["attendance"], t["employees"], t["shifts"])
        for punches in (t.punches_with_copies, t.punches)
    ]
    assert found[0].count() > 0
    assert found[0].exceptAll(found[1]).count() == found[1].exceptAll(found[0]).count() == 0
    plan = found[0]._jdf.queryExecution().executedPlan().toString()
    assert "device_id" not in plan and "received_at" not in plan


def test_ids_by_range(spark, tmp_path):
    rows = spark.range(0, 5000, 7).selectExpr("id * 31 % 5003 AS place").repartition(9)
    by_range(rows, "part", ["place"]).write.parquet(f"{tmp_path}/ranged")
    found = assign_ids_by_range(spark.read.parquet(f"{tmp_path}/ranged"), "id", 100, "part", ["place"])
    ids = [r.id for r in found.orderBy("place").collect()]
    assert ids == list(range(100, 100 + len(ids)))


@pytest.fixture()
def folder(spark, tmp_path):
    rows = {
        "departments": [(1, "A")],
        "job_roles": [(1, "Clerk", 1)],
        "shifts": SHIFTS,
        "employees": [employee(5, 1), employee(9, 1, email=" Taken@x.org")],
    }
    for name, some in rows.items():
        table(spark, name, some).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_hires(spark, folder):
    """Invented people, each of whom breaks another rule but for two."""
    good = dict(first_name="Bo", last_name="Ek", department_id=1, role_id=1, shift_id=2, hire_date=date(2026, 1, 5), salary=Decimal(5))
    people = [
        dict(good, email="z@x.org", phone="1", place=8),
        dict(good, email="a@x.org", phone="2", place=3),
        dict(good, email="taken@x.org ", phone="3", place=1),
        dict(good, email="b@x.org", phone="5", place=1),  # phone of employee 5
        dict(good, email="C@x.org", phone="6", place=1),
        dict(good, email="c@x.org", phone="7", place=1),
        dict(good, email="d@x.org", phone="8", place=1, salary=None),
        dict(good, email="e@x.org", phone="9" * 21, place=1, role_id=4),
        dict(good, email="f@x.org", phone="10", place=1, salary=Decimal(0)),
    ]
    columns = "first_name string, last_name string, department_id long, role_id long, shift_id long, hire_date date, salary decimal(12,2)"
    hires = spark.createDataFrame([tuple(p.values()) for p in people], f"{columns}, email string, phone string, place int")
    first = loading.hire_employees(spark, folder, hires, ["place"])
    assert [(r.employee_id, r.email, r.status) for r in first.orderBy("employee_id").collect()] == [
        (10, "a@x.org", "Active"),
        (11, "z@x.org", "Active"),
    ]
    published = first.inputFiles()[0].split("/hired.parquet")[0]
    assert read_table(spark, published, "employees").count() == 4
    why = {r.email: r.reasons for r in spark.read.parquet(f"{published}/quarantine/hires.parquet").collect()}
    assert why["e@x.org"] == ["too_long_phone", "unknown_role_id"]
    assert why["C@x.org"] == why["c@x.org"] == why["taken@x.org "] == ["shared_email"]
    assert len(why) == 7
    assert loading.hire_employees(spark, folder, hires, ["place"], folder=published).count() == 0


def test_roles_of_rejected_departments(spark):
    """Two departments share a name, so neither is loaded and their roles are rejected."""
    departments = table(spark, "departments", [(1, "Sales"), (2, " sales"), (3, "Legal")])
    loaded = load_lookup("departments", departments).kept
    roles = load_lookup("job_roles", table(spark, "job_roles", [(1, "Rep", 1), (2, "Judge", 3)]), loaded)
    assert [r.role_id for r in roles.kept.collect()] == [2]
    assert roles.rejected.first().reasons == ["unknown_department"]
