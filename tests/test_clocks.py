"""Clocks filled from punches, device clocks, and months changed after their close, on small rows."""

from datetime import date, datetime, timedelta

from tests.test_new_records import SHIFTS, employee, table
from timeclerk.operators import attendance_rules, closed_month, punch_clocks

DAY = date(2025, 3, 4)


def at(hour, minute=0, day=4):
    return datetime(2025, 3, day, hour, minute)


def punches(spark, rows):
    """(employee, direction, time[, device[, delay in seconds]])"""
    full = [(*row, *("gate", 0)[len(row) - 3 :]) for row in rows]
    return table(
        spark, "clock_punches",
        [(i, who, device, ts, way, ts + timedelta(seconds=delay)) for i, (who, way, ts, device, delay) in enumerate(full)],
    )


def test_missing_clocks_come_from_the_work_day(spark):
    staff = [employee(i, shift) for i, shift in enumerate([1, 1, 1, 1, 3, 9, 1, 1], 1)]
    swipes = [
        (1, "IN", at(6, 30)), (1, "OUT", at(11)), (1, "IN", at(12)), (1, "OUT", at(15)),  # late, back after lunch
        (2, "IN", at(5)), (2, "OUT", at(11)), (2, "IN", at(12)),  # came back and never left
        (3, "IN", at(5)), (3, "OUT", at(13)),  # on leave: not filled
        (4, "OUT", at(7)),  # left before the supplied arrival
        (5, "IN", at(22)), (5, "OUT", at(5, day=5)),  # the night belongs to the day on which it began
        (6, "IN", at(6)), (6, "OUT", at(9)),  # no known shift, so no work day
        (7, "OUT", at(13)),  # no arrival at all
        (8, "IN", at(5)), (8, "OUT", at(13)),  # supplied clocks stay
    ]
    supplied = {3: (None, None, "LEAVE"), 4: (at(8), None, "P"), 8: (at(7), at(9), None)}
    records = [(i, i, DAY, *supplied.get(i, (None, None, None)), None, at(20)) for i in range(1, 9)]
    people, shifts = table(spark, "employees", staff), table(spark, "shifts", SHIFTS)
    kept = attendance_rules.flag_attendance(table(spark, "attendance", records), people, shifts).where("_kept")
    filled = attendance_rules.kept_records(punch_clocks.fill_clocks(kept, punches(spark, swipes), people, shifts))
    assert {r.employee_id: (r.clock_in, r.clock_out, r.status) for r in filled.collect()} == {
        1: (at(6, 30), at(15), "L"),
        2: (at(5), at(14), "P"),
        3: (None, None, "LEAVE"),
        4: (at(8), at(14), "P"),
        5: (at(22), at(5, day=5), "P"),
        6: (None, None, "A"),
        7: (None, None, "A"),
        8: (at(7), at(9), "L"),
    }


def test_devices_are_measured_against_the_middle_one(spark):
    """Even numbers of values take the lower one; 60 seconds off is still right."""
    delays = {"a": [5, 5, 900], "b": [5, 65], "c": [65], "d": [66, 66], "e": [-300, -300, 5], "f": [4, 5]}
    rows = [(1, "IN", at(8), device, delay) for device, values in delays.items() for delay in values]
    swipes = punches(spark, rows)
    errors = punch_clocks.clock_errors(punch_clocks.device_delays(swipes))
    assert {r.device_id: r.correction_seconds for r in errors.collect()} == {"d": 61, "e": -305}
    moved = punch_clocks.correct_punch_times(swipes, errors).collect()
    assert len(moved) == len(rows)
    assert {(r.device_id, r.punch_ts) for r in moved} == {
        (device, at(8) + timedelta(seconds={"d": 61, "e": -305}.get(device, 0))) for device in delays
    }
    nothing = punches(spark, [])
    assert punch_clocks.correct_punch_times(nothing, punch_clocks.clock_errors(punch_clocks.device_delays(nothing))).count() == 0


def test_only_changed_figures_are_reported(spark):
    closed = at(0, day=20)
    before, later = at(12, day=10), at(12, day=25)
    record = lambda i, who, day, status, seen: (i, who, date(2025, 3, day), at(6, day=day), at(14, day=day), status, None, seen)
    records = [
        record(1, 1, 4, "P", before),
        record(2, 1, 5, "P", later),  # arrived late: a day more
        record(3, 2, 4, "P", before),
        record(4, 2, 4, "P", later),  # second record of a known day: rejected in both states
        record(5, 3, 4, "P", before),  # corrected late to an absence
        record(6, 4, 4, "P", before),  # corrected late, without effect on the figures
        record(7, 5, 4, "P", later),  # nothing known at the close
        record(8, 6, 4, "P", before),  # corrected in time
    ]
    edit = lambda i, target, status, changed: (i, target, target, DAY, at(6), at(14), status, None, changed)
    edits = [edit(1, 5, "A", later), edit(2, 6, "WFH", later), edit(3, 8, "A", before)]
    people, shifts = table(spark, "employees", [employee(i, 1) for i in range(1, 7)]), table(spark, "shifts", SHIFTS)
    kept = attendance_rules.load_attendance(table(spark, "attendance", records), people, shifts).kept
    found = closed_month.changes_after_close(kept, table(spark, "attendance_corrections", edits), people, shifts, closed)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 480, 960), (3, 1, 0, 480, 0), (5, 0, 1, 0, 480)]
