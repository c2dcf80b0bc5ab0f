"""Per-employee punch order, stitched across hours, against a brute-force sort."""

import random
from datetime import datetime, timedelta

from timeclerk.operators import punches as P
from timeclerk.sources import schemas as S


def test_neighbours_match_brute_force(spark):
    rng = random.Random(7)
    start = datetime(2025, 3, 1, 22, 0, 0)
    rows = []
    for pid in range(1, 400):
        emp = rng.choice([1, 2, 3])
        # Punch times cluster so that ties, hour edges and midnight all occur.
        ts = start + timedelta(seconds=rng.choice([0, 59, 3599, 3600, 7200]) + rng.randrange(0, 3) * 1800)
        rows.append((pid, emp, "door", ts, rng.choice(["IN", "OUT"]), ts))
    df = spark.createDataFrame(rows, S.CLOCK_PUNCHES)
    got = {r.punch_id: (r.prev.punch_id if r.prev else None, r.next.punch_id if r.next else None) for r in P.with_neighbours(df).collect()}
    want = {}
    for emp in (1, 2, 3):
        seq = sorted((r for r in rows if r[1] == emp), key=lambda r: (r[3], r[0]))
        for i, r in enumerate(seq):
            want[r[0]] = (seq[i - 1][0] if i else None, seq[i + 1][0] if i + 1 < len(seq) else None)
    assert got == want
    taps = {r.punch_id: (r.previous_punch_id, r.gap_seconds) for r in P.double_taps(df).collect()}
    by_id = {r[0]: r for r in rows}
    for pid, (prev, _) in want.items():
        if prev is None:
            continue
        gap = (by_id[pid][3] - by_id[prev][3]).total_seconds()
        same = by_id[pid][4] == by_id[prev][4]
        assert (pid in taps) == (same and gap <= 120)


def test_odd_punches_among_neighbours(spark):
    """Equal punches keep one order over the hour's edge; those without a badge or time are left out."""
    at = datetime(2025, 3, 1, 9)
    later = at + timedelta(hours=2)
    rows = [
        (1, 1, "door", at, "IN", at),
        (2, 1, "door", later, "OUT", later),
        (2, 1, "gate", later, "OUT", later),
        (3, 1, "door", later + timedelta(hours=1), "IN", later),
        (4, None, "door", at, "IN", at),
        (5, 1, "door", None, "IN", at),
    ]
    found = P.with_neighbours(spark.createDataFrame(rows, S.CLOCK_PUNCHES)).collect()
    ids = sorted((r.punch_id, r.prev.punch_id if r.prev else 0, r.next.punch_id if r.next else 0) for r in found)
    assert ids == [(1, 0, 2), (2, 1, 2), (2, 2, 3), (3, 2, 0)]
