"""Shift coverage and overtime on made-up rows, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from timeclerk.operators import reports as R
from timeclerk.operators.calendar import expected_roster
from timeclerk.sources import schemas as S


@pytest.fixture(scope="module")
def shifts(spark):
    return spark.createDataFrame([(1, "Day", 9 * 3600, 17 * 3600, 10), (2, "Night", 22 * 3600, 6 * 3600, 10)], S.SHIFTS)


def staff(spark, *rows):
    return spark.createDataFrame(rows, "employee_id long, shift_id long, hire_date date, status string")


def records(spark, *rows):
    return spark.createDataFrame(
        rows, "employee_id long, att_date date, status string, clock_in timestamp_ntz, clock_out timestamp_ntz"
    )


def test_coverage_counts_only_people_employed_that_day(spark, shifts):
    mon, tue, wed = (date(2025, 7, day) for day in (7, 8, 9))
    people = staff(
        spark,
        (1, 1, date(2020, 1, 1), "Active"),
        (2, 1, tue, "Active"),
        (3, 1, date(2020, 1, 1), " inactive"),
        (4, 1, date(2020, 1, 1), "Inactive"),
        (5, 1, None, None),
    )
    seen = records(spark, (1, mon, "P", None, None), (1, tue, "A", None, None), (2, tue, "LEAVE", None, None), (3, tue, "L", None, None))
    holidays = spark.createDataFrame([], S.HOLIDAYS)
    roster = expected_roster(people, shifts, holidays, mon, wed, also=("hire_date", "status"))
    found = [tuple(r)[2:] for r in R.shift_coverage(seen, roster, shifts).collect()]
    # Employee 3 left after Tuesday, 4 before the period, and 2 started on Tuesday.
    assert found == [
        (mon, 3, 1, 0, 0, 2, Decimal("33.33")),
        (tue, 4, 1, 1, 1, 1, Decimal("25.00")),
        (wed, 3, 0, 0, 0, 3, Decimal("0.00")),
    ]


def test_overtime_is_time_beyond_the_shift(spark, shifts):
    def at(day, hour, minute=0):
        return datetime(2025, 7, day, hour, minute)

    people = staff(spark, (1, 1, None, None), (2, 2, None, None))
    seen = records(
        spark,
        (1, date(2025, 7, 7), "P", at(7, 9), at(7, 18, 30)),
        (1, date(2025, 7, 8), "P", at(8, 9), at(8, 12)),
        (1, date(2025, 7, 9), "LEAVE", at(9, 9), at(9, 23)),
        (2, date(2025, 7, 7), "L", at(7, 22), at(8, 7)),
        (2, date(2025, 7, 8), "P", at(8, 22), at(8, 6)),
    )
    found = {r.employee_id: (r.worked_days, r.overtime_minutes) for r in R.overtime_by_employee(seen, people, shifts).collect()}
    assert found == {1: (2, 90), 2: (1, 60)}
