"""Rules and reports on a small hand-built dataset that hits the edge cases.

All people, emails and phone numbers below are made up for the test.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from timeclerk.operators import absence as A
from timeclerk.operators import attendance_rules as T
from timeclerk.operators import calendar as C
from timeclerk.operators import corrections as K
from timeclerk.operators import integrity as I
from timeclerk.operators import metrics as M
from timeclerk.operators import reports as R
from timeclerk.operators.ids import assign_consecutive_ids
from timeclerk.operators.tables import append_with_defaults, insert_ignore
from timeclerk.sources import schemas as S

JULY = (2025, 7)


def ts(day: str, clock: str) -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}")


def att_row(i, emp, day, cin, cout, status):
    return (
        i,
        emp,
        date.fromisoformat(day),
        ts(day, cin) if cin else None,
        ts(day, cout) if cout else None,
        status,
        None,
        ts(day, "20:00:00"),
    )


RAW = [
    att_row(1, 1, "2025-07-01", "09:40:00", None, None),
    att_row(2, 1, "2025-07-02", "09:40:01", "18:30:00", None),
    att_row(3, 1, "2025-07-03", "10:15:30", None, "WFH"),
    att_row(4, 1, "2025-07-04", "09:30:00", "13:30:00", "LEAVE"),
    att_row(5, 1, "2025-07-07", "09:15:00", "18:00:59", None),
    att_row(6, 2, "2025-07-01", "08:45:00", "17:00:00", None),
    att_row(7, 2, "2025-07-15", None, None, None),
    att_row(8, 2, "2025-07-16", None, None, "LEAVE"),
    att_row(9, 3, "2025-07-01", "22:00:00", None, None),
    att_row(10, 3, "2025-07-02", None, None, "WFH"),
    att_row(11, 5, "2025-06-30", "09:30:00", "18:30:00", None),
    att_row(12, 2, "2024-07-01", "08:00:00", "17:00:00", None),
]


@pytest.fixture(scope="module")
def t(spark):
    def emp(i, first, last, dept, role, shift, status):
        return (i, first, last, f"e{i}@example.com", f"555000{i}", dept, role, shift, date(2024, 1, 1), Decimal("50000.00"), status)

    tables = {
        "departments": spark.createDataFrame(
            [(1, "Engineering"), (2, "Sales"), (3, "Finance"), (4, "Legal")], S.DEPARTMENTS
        ),
        "job_roles": spark.createDataFrame([(1, "Developer", 1), (2, "Seller", 2), (3, "Auditor", 3)], S.JOB_ROLES),
        "shifts": spark.createDataFrame(
            [(1, "General", 34200, 66600, 10), (2, "Early", 28800, 61200, 10), (3, "Late", 43200, 75600, 10)],
            S.SHIFTS,
        ),
        "holidays": spark.createDataFrame([(date(2025, 7, 17), "Company Day")], S.HOLIDAYS),
        "employees": spark.createDataFrame(
            [
                emp(1, "Ada", "Stone", 1, 1, 1, "Active"),
                emp(2, "Ben", "Cole", 1, 1, 2, "Active"),
                emp(3, "Cy", "Park", 2, 2, 3, "Inactive"),
                emp(4, "abe", "Wu", 1, 3, 1, "Active"),
                emp(5, "Eve", "Ng", 3, 3, 1, "Active"),
            ],
            S.EMPLOYEES,
        ),
        "attendance": spark.createDataFrame(RAW, S.ATTENDANCE),
    }
    tables["classified"] = T.load_attendance(tables["attendance"], tables["employees"], tables["shifts"]).kept.cache()
    return tables


def by_id(df, key="attendance_id"):
    return {r[key]: r for r in df.collect()}


def test_classification_and_clock_out(t):
    rows = by_id(t["classified"])
    expected = {
        1: ("P", "18:30:00"),
        2: ("L", "18:30:00"),
        3: ("WFH", "18:30:00"),
        4: ("LEAVE", "13:30:00"),
        5: ("P", "18:00:59"),
        6: ("L", "17:00:00"),
        7: ("A", None),
        8: ("LEAVE", None),
        9: ("L", "21:00:00"),
        10: ("WFH", "21:00:00"),
        11: ("P", "18:30:00"),
        12: ("P", "17:00:00"),
    }
    for i, (status, out) in expected.items():
        assert rows[i].status == status, i
        assert (rows[i].clock_out.strftime("%H:%M:%S") if rows[i].clock_out else None) == out, i


def test_calendar_and_roster(spark, t):
    assert C.calendar_days(spark, date(2025, 7, 1), date(2025, 7, 31)).count() == 31
    assert C.business_days(spark, t["holidays"], date(2025, 7, 1), date(2025, 7, 31)).count() == 22
    roster = C.expected_roster(t["employees"], t["shifts"], t["holidays"], date(2025, 7, 1), date(2025, 7, 31))
    assert roster.count() == 110
    with pytest.raises(ValueError):
        C.calendar_days(spark, date(2025, 7, 2), date(2025, 7, 1))


def test_daily_and_monthly_minutes(spark, t):
    pairs = spark.createDataFrame(
        [(1, date(2025, 7, 4)), (2, date(2025, 7, 15)), (3, date(2025, 7, 1)), (3, date(2025, 7, 2)), (4, date(2025, 7, 1))],
        "employee_id bigint, att_date date",
    )
    daily = {(r.employee_id, r.att_date.day): r.work_minutes for r in M.daily_work_minutes(pairs, t["classified"]).collect()}
    assert daily == {(1, 4): 240, (2, 15): 0, (3, 1): -60, (3, 2): 0, (4, 1): 0}
    monthly = by_id(M.monthly_work_minutes(t["employees"], t["classified"], *JULY), "employee_id")
    assert {k: v.work_minutes for k, v in monthly.items()} == {1: 2078, 2: 495, 3: -60, 4: 0, 5: 0}
    rng = by_id(M.range_work_hours(t["employees"], t["classified"], date(2025, 7, 1), date(2025, 7, 4)), "employee_id")
    assert {k: str(v.work_hours) for k, v in rng.items()} == {1: "25.88", 2: "8.25", 3: "-1.00", 4: "0.00", 5: "0.00"}
    total = by_id(M.with_total_hours(t["classified"]))
    assert str(total[1].total_hours) == "8.83" and str(total[9].total_hours) == "-1.00"
    assert all(str(total[i].total_hours) == "0.00" for i in (4, 7, 8, 10))


def test_reports(t):
    c, e = t["classified"], t["employees"]
    summary = by_id(R.monthly_summary(c, e, t["departments"], t["job_roles"], *JULY), "employee_id")
    counts = {k: tuple(v)[4:] for k, v in summary.items()}
    assert counts == {4: (0, 0, 0, 0, 0), 1: (2, 1, 1, 1, 0), 2: (0, 1, 0, 1, 1), 5: (0, 0, 0, 0, 0), 3: (0, 1, 1, 0, 0)}
    late = [(r.employee_id, r.minutes_late) for r in R.late_arrivals(c, e, t["shifts"], *JULY).collect()]
    assert late == [(3, 590), (2, 35), (1, 0)]
    absent = R.absentees_on_date(c, e, t["departments"], t["job_roles"], date(2025, 7, 15)).collect()
    assert [r.employee_id for r in absent] == [2]
    top = [(r.employee_id, str(r.work_hours)) for r in R.monthly_work_hours_top(c, e, *JULY).collect()]
    assert top == [(1, "34.63"), (2, "8.25"), (4, "0.00"), (5, "0.00"), (3, "-1.00")]
    kpis = {r.department_name: (str(r.avg_presence_pct), str(r.avg_hours)) for r in R.department_kpis(c, e, t["departments"], *JULY).collect()}
    assert kpis == {"Engineering": ("56.67", "21.44"), "Sales": ("100.00", "-1.00")}
    low = [(r.employee_id, r.attended_days, r.total_days, str(r.presence_pct)) for r in R.low_presence(c, e, *JULY).collect()]
    assert low == [(2, 1, 3, "33.33")]
    view = R.attendance_month_view(c, e).collect()
    assert len(view) == 6
    assert [r for r in view if r.employee_id == 4][0].y is None
    sl = [(r.employee_id, str(r.work_hours)) for r in R.attendance_month_slice(c, e, *JULY).collect()]
    assert sl == [(1, "34.63"), (2, "8.25"), (3, "-1.00")]
    rec = [(r.employee_id, r.total_days_present, r.total_days_late) for r in R.recorded_days_summary(c, e, *JULY).collect()]
    assert rec == [(1, 5, 1), (2, 3, 1), (3, 2, 1)]


def _correct(spark, t, rows):
    changes = spark.createDataFrame(rows, S.ATTENDANCE_CORRECTIONS)
    return by_id(K.apply_corrections(t["classified"], changes, t["employees"], t["shifts"]).snapshot)


def _fix(cid, rec, cin, cout, status, when="2025-08-01T10:00:00"):
    return (cid, rec.attendance_id, rec.employee_id, rec.att_date, cin, cout, status, None, datetime.fromisoformat(when))


def test_corrections(spark, t):
    cur = by_id(t["classified"])
    r1 = cur[1]
    out = _correct(spark, t, [_fix(1, r1, ts("2025-07-01", "10:00:00"), r1.clock_out, r1.status)])
    assert out[1].status == "L"
    r3 = cur[3]
    out = _correct(spark, t, [_fix(1, r3, ts("2025-07-03", "09:00:00"), r3.clock_out, "WFH")])
    assert out[3].status == "P"
    r7 = cur[7]
    out = _correct(spark, t, [_fix(1, r7, ts("2025-07-15", "08:00:00"), None, "A")])
    assert out[7].status == "A" and out[7].clock_out is None
    out = _correct(spark, t, [_fix(1, r7, ts("2025-07-15", "08:00:00"), None, None)])
    assert out[7].status == "P" and out[7].clock_out == ts("2025-07-15", "17:00:00")
    r5 = cur[5]
    out = _correct(spark, t, [_fix(1, r5, r5.clock_in, None, "P")])
    assert out[5].status == "P" and out[5].clock_out == ts("2025-07-07", "18:30:00")
    # Two corrections: the second keeps the first's clock-in, so its supplied status stands.
    out = _correct(
        spark,
        t,
        [
            _fix(1, r1, ts("2025-07-01", "10:00:00"), r1.clock_out, "P", "2025-08-01T10:00:00"),
            _fix(2, r1, ts("2025-07-01", "10:00:00"), r1.clock_out, "WFH", "2025-08-02T10:00:00"),
            (3, 999, 1, date(2025, 7, 1), None, None, None, None, datetime(2025, 8, 3)),
        ],
    )
    assert out[1].status == "WFH"
    assert 999 not in out


def test_backfill_and_override(t):
    c, e, s = t["classified"], t["employees"], t["shifts"]
    full = by_id(T.recompute_status(c, e, s))
    assert [full[i].status for i in (3, 4, 8, 10)] == ["L", "P", "A", "A"]
    assert full[10].clock_out == ts("2025-07-02", "21:00:00")
    kept = by_id(T.recompute_status(c, e, s, preserve=("WFH", "LEAVE")))
    before = by_id(c)
    assert all(tuple(kept[i]) == tuple(before[i]) for i in before)
    over = by_id(T.override_status(c, e, s, date(2025, 7, 15), date(2025, 7, 15), "WFH"))
    assert over[7].status == "WFH" and over[7].clock_out == ts("2025-07-15", "17:00:00")
    assert all(tuple(over[i]) == tuple(before[i]) for i in before if i != 7)


def test_late_without_clock_in_sorts_last(spark, t):
    c = t["classified"].withColumn("status", F.when(F.col("attendance_id") == 7, "L").otherwise(F.col("status")))
    late = R.late_arrivals(c, t["employees"], t["shifts"], *JULY).collect()
    assert late[-1].employee_id == 2 and late[-1].minutes_late is None
    assert late[-1].clock_in_time is None


def test_integrity_finds_planted_defects(spark, t):
    tables = {k: t[k] for k in I.CHECKED_TABLES}
    assert I.validate_all(tables).count() == 0
    emp = t["employees"]
    bad = dict(tables)
    bad["employees"] = emp.withColumn(
        "first_name", F.when(F.col("employee_id") == 1, None).otherwise(F.col("first_name"))
    ).withColumn("email", F.when(F.col("employee_id") == 2, "E1@EXAMPLE.COM ").otherwise(F.col("email")))
    assert [r.rule for r in I.check_not_null(bad).collect()] == ["not_null:first_name"]
    uniq = I.check_unique(bad).collect()
    assert [(r.rule, r.row_key, r.value) for r in uniq] == [("unique:email", "e1@example.com", "2")]
    sal = emp.withColumn("salary", F.when(F.col("employee_id") == 3, F.lit(0).cast("decimal(12,2)")).otherwise(F.col("salary")))
    assert [r.value for r in I.check_salary_positive(sal).collect()] == ["0.00"]
    att = t["attendance"].withColumn("status", F.when(F.col("attendance_id") == 1, "X").otherwise(F.col("status")))
    assert [r.value for r in I.check_enum({**tables, "attendance": att}).collect()] == ["X"]
    phone = emp.withColumn("phone", F.when(F.col("employee_id") == 4, "1" * 21).otherwise(F.col("phone")))
    assert [r.value for r in I.check_length({**tables, "employees": phone}).collect()] == ["21"]
    orphan = t["attendance"].withColumn("employee_id", F.when(F.col("attendance_id") == 1, 99).otherwise(F.col("employee_id")))
    fk = I.check_foreign_keys({**tables, "attendance": orphan}).collect()
    assert [(r.rule, r.row_key, r.value) for r in fk] == [("fk:employee_id", "1", "99")]


def test_delete_and_rekey(spark, t):
    d, r, e = t["departments"], t["job_roles"], t["employees"]
    ok = I.delete_departments_restrict(spark, d, r, e, [4])
    assert ok.departments.count() == 3
    blocked = I.delete_departments_restrict(spark, d, r, e, [1, 4])
    assert blocked.departments is None
    assert {x.department_id: x.deleted for x in blocked.report.collect()} == {1: False, 4: False}
    new_e, new_a = I.delete_employees_cascade(e, t["attendance"], F.col("employee_id") == 2)
    assert new_e.count() == 4 and new_a.count() == 8
    dd, rr, ee = I.rekey_departments(d, r, e, {1: 10})
    assert sorted(x.employee_id for x in ee.where("department_id = 10").collect()) == [1, 2, 4]
    assert [x.role_id for x in rr.where("department_id = 10").collect()] == [1]
    with pytest.raises(I.KeyCollision):
        I.rekey_departments(d, r, e, {1: 2})


def test_inserts_and_ids(spark, t):
    hol = t["holidays"]
    batch = spark.createDataFrame(
        [(date(2025, 7, 17), "Other Name"), (date(2025, 8, 15), "Mid August")], S.HOLIDAYS
    )
    out = {r.holiday_date: r.name for r in insert_ignore(hol, batch, ["holiday_date"], ["name"]).collect()}
    assert out == {date(2025, 7, 17): "Company Day", date(2025, 8, 15): "Mid August"}
    shifts = append_with_defaults(
        t["shifts"], spark.createDataFrame([(4, "Night", 0, 28800)], "shift_id long, shift_name string, shift_start int, shift_end int"), {"grace_minutes": 10}
    )
    assert shifts.where("shift_id = 4").first().grace_minutes == 10
    new = spark.createDataFrame([(1, date(2025, 7, 21)), (2, date(2025, 7, 21))], "employee_id bigint, att_date date")
    ids = assign_consecutive_ids(new, "attendance_id", 13, "att_date", ["employee_id"])
    assert sorted(r.attendance_id for r in ids.collect()) == [13, 14]


def test_no_shows_and_records(spark, t):
    ns = A.monthly_summary_with_no_shows(spark, t["classified"], t["employees"], t["shifts"], t["holidays"], *JULY)
    e1 = by_id(ns, "employee_id")[1]
    assert e1.expected_days == 22 and e1.no_show_days == 17 and e1.absent_total == 17
    out = A.record_no_shows(t["classified"], t["employees"], t["shifts"], t["holidays"], *JULY)
    new = out.where("attendance_id > 12").orderBy("attendance_id").collect()
    assert new[0].attendance_id == 13 and all(r.status == "A" for r in new)
    assert len(new) == 110 - 10


def test_generic_restrict_rekey_and_inserts(spark, t):
    from timeclerk.operators.tables import append_rows, assign_ids

    tables = {k: t[k] for k in I.CHECKED_TABLES}
    blocked = I.delete_restrict(spark, tables, "shifts", [1])
    assert not blocked.deleted and blocked.references.count() == 1
    gone = I.delete_restrict(spark, tables, "employees", [4])
    assert gone.deleted and gone.tables["employees"].count() == 4
    busy = I.delete_restrict(spark, tables, "employees", [1])
    assert not busy.deleted and busy.references.first().references == 5
    out = I.rekey_cascade(tables, "shifts", {3: 30})
    assert [r.shift_id for r in out["employees"].where("employee_id = 3").collect()] == [30]
    with pytest.raises(I.KeyCollision):
        I.rekey_cascade(tables, "employees", {1: 2})
    emp = append_rows(
        t["employees"],
        spark.createDataFrame(
            [(6, "Ida", "Moss", "e6@example.com", "5550006", 1, 1, 1, date(2025, 1, 1), Decimal("1.00"))],
            "employee_id long, first_name string, last_name string, email string, phone string, department_id long, "
            "role_id long, shift_id long, hire_date date, salary decimal(12,2)",
        ),
        "employees",
    )
    assert emp.where("employee_id = 6").first().status == "Active"
    new = spark.createDataFrame([(date(2025, 7, 22), 1), (date(2025, 7, 21), 2)], "att_date date, employee_id bigint")
    ids = {r.employee_id: r.attendance_id for r in assign_ids(new, t["attendance"], "attendance_id", ["att_date", "employee_id"]).collect()}
    assert ids == {2: 13, 1: 14}
