"""Peaks on site, joint swipes, planned leave and the stored month view, on small rows."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from timeclerk.operators import punches as P
from timeclerk.operators.absence import leave_against_requests
from timeclerk.plans import month_view
from timeclerk.plans.punches import peak_people_on_site
from timeclerk.sources.schemas import TABLES

START = datetime(2025, 3, 1)


def test_peaks_match_a_count_of_every_moment(spark):
    """Stays over midnight and several days, of no length, and ending as others begin."""
    draw = random.Random(3)
    stays = [(START + timedelta(hours=draw.randrange(200)), draw.choice([0, 1, 1, 5, 9, 24, 60])) for _ in range(60)]
    stays = [(a, a + timedelta(hours=n)) for a, n in stays] + [(START + timedelta(days=20), START + timedelta(days=23))]
    expected = {}
    for hour in range(24 * 30):
        moment = START + timedelta(hours=hour)
        people = sum(a <= moment < b for a, b in stays)
        if people > expected.get(moment.date(), (0,))[0]:
            expected[moment.date()] = (people, moment)
    found = P.peak_occupancy(spark.createDataFrame(stays, "start_ts timestamp_ntz, end_ts timestamp_ntz"))
    assert {r.day: (r.peak_people, r.peak_ts) for r in found.collect()} == expected
    assert P.peak_occupancy(spark.createDataFrame([], "start_ts timestamp_ntz, end_ts timestamp_ntz")).count() == 0


def test_people_who_leave_right_after_midnight(spark):
    """Nothing happens at midnight itself, but the most people of the second day are there then."""
    stays = [(START + timedelta(hours=20, minutes=i), START + timedelta(hours=24, minutes=20 + i)) for i in range(3)]
    stays += [(None, START), (START, None), (START + timedelta(hours=30), START + timedelta(hours=31))]
    found = P.peak_occupancy(spark.createDataFrame(stays, "start_ts timestamp_ntz, end_ts timestamp_ntz"))
    midnight = START + timedelta(days=1)
    assert {tuple(r) for r in found.collect()} == {
        (START.date(), 3, START + timedelta(hours=20, minutes=2)),
        (midnight.date(), 3, midnight),
    }


def test_peaks_read_and_pair_the_punches_once(spark, data_dir):
    """Hours, midnights and moments all rest on the same stays."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        plan = peak_people_on_site(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan parquet [punch_id") == 1
    assert plan.count("Generate inline") == 1


def test_buddies_match_a_walk_over_each_device(spark):
    """One gate takes most swipes; pairs also follow each other across the hour."""
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        second = draw.randrange(4) * 86400 + 3590 + draw.randrange(900)
        device = draw.choice(["gate", "gate", "gate", "door"])
        ts = START + timedelta(seconds=second)
        rows.append((i, draw.randrange(6), device, ts, draw.choice(["IN", "IN", "OUT"]), ts))
    days, swipes = defaultdict(set), Counter()
    for device in ("gate", "door"):
        own = sorted((r[3], r[0], r[1], r[4]) for r in rows if r[2] == device)
        for (ts, _, who, way), (after, _, other, next_way) in zip(own, own[1:]):
            if who != other and way == next_way and after - ts <= timedelta(seconds=10):
                pair = (min(who, other), max(who, other))
                days[pair].add(ts.date())
                swipes[pair] += 1
    expected = {(*pair, len(own), swipes[pair]) for pair, own in days.items() if len(own) >= 3}
    assert expected
    assert {tuple(r) for r in P.buddy_pairs(spark.createDataFrame(rows, TABLES["clock_punches"])).collect()} == expected


def test_planned_leave(spark):
    """Repeated requests, late approvals, unknown employees and approved days worked."""
    day = date(2025, 3, 4)
    midnight = datetime(2025, 3, 4)
    before, after = midnight - timedelta(seconds=1), midnight + timedelta(days=2)
    records = [(i, i, day, None, None, status, None, after) for i, status in enumerate(["LEAVE", "LEAVE", "LEAVE", "A", "P"])]
    requests = [(1, 0, after), (2, 0, before), (3, 1, midnight), (4, 3, before), (5, 4, None), (6, 5, before), (7, 99, before)]
    employees = spark.range(6).withColumnRenamed("id", "employee_id")
    found = leave_against_requests(
        spark.createDataFrame(records, TABLES["attendance"]),
        spark.createDataFrame([(i, who, day, at) for i, who, at in requests], TABLES["leave_requests"]),
        employees,
    )
    assert {r.employee_id: (r.status, r.approved_at, r.planned) for r in found.collect()} == {
        0: ("LEAVE", before, True),
        1: ("LEAVE", midnight, False),
        2: ("LEAVE", None, False),
        3: ("A", before, True),
        5: (None, before, True),
    }


def test_second_refresh_changes_nothing(spark, data_dir):
    folder = month_view.store_month_view(spark, data_dir)
    stored = month_view.read_month_view(spark, folder)
    size = stored.count()
    changed = month_view.refresh_month_view(spark, data_dir, folder)
    assert 0 < changed.count() < size / 2
    assert month_view.refresh_month_view(spark, data_dir, folder).count() == 0
    now = month_view.read_month_view(spark, folder)
    assert now.count() == size
    assert changed.subtract(now).count() == 0
