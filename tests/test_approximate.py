"""Approximate jobs stay within their error budgets against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.plans import approximate as AP
from timeclerk.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


def test_daily_attendees_within_five_percent(spark, data_dir, inputs):
    est = {r.att_date: r.attendees_estimate for r in AP.approx_daily_attendees(spark, data_dir).collect()}
    exact = {
        r.att_date: r.n
        for r in inputs.classified.where(F.col("status").isin(*E.ATTENDED))
        .groupBy("att_date")
        .agg(F.countDistinct("employee_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n, (d, est[d], n)


def test_device_people_within_five_percent(spark, data_dir, inputs):
    out = AP.approx_device_people(spark, data_dir).collect()
    exact = {
        (r.device_id, r.month): (r.n, r.p)
        for r in inputs.punches.withColumn("month", F.trunc(F.to_date("punch_ts"), "month"))
        .groupBy("device_id", "month")
        .agg(F.countDistinct("employee_id").alias("n"), F.count(F.lit(1)).alias("p"))
        .collect()
    }
    assert len(out) == len(exact)
    for r in out:
        n, p = exact[(r.device_id, r.month)]
        assert abs(r.people_estimate - n) <= 0.05 * n
        assert r.punches == p


def test_arrival_quantiles_are_ranked_values(spark, data_dir, inputs):
    t = inputs
    s = t["shifts"].select("shift_id", "shift_name", "shift_start")
    offs = (
        t.classified.where(F.col("clock_in").isNotNull())
        .join(t["employees"].select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .select(
            "shift_name",
            F.trunc("att_date", "month").alias("month"),
            (E.whole_seconds(E.at_second_of_day("att_date", "shift_start"), "clock_in") / 60.0).alias("o"),
        )
        .groupBy("shift_name", "month")
        .agg(F.sort_array(F.collect_list("o")).alias("vals"))
        .collect()
    )
    groups = {(r.shift_name, r.month): r.vals for r in offs}
    out = AP.approx_arrival_quantiles(spark, data_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.shift_name, r.month)]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (q, v, n)


def test_busiest_devices_thresholds(spark, data_dir, inputs):
    counts = (
        inputs.punches.withColumn("month", F.trunc(F.to_date("punch_ts"), "month"))
        .groupBy("month", "device_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    totals = {}
    for r in counts:
        totals[r.month] = totals.get(r.month, 0) + r.n
    out = {(r.month, r.device_id): r.punches_estimate for r in AP.approx_busiest_devices(spark, data_dir).collect()}
    for r in counts:
        share = r.n / totals[r.month]
        if share >= 0.05:
            assert (r.month, r.device_id) in out
        if share < 0.045:
            assert (r.month, r.device_id) not in out
        if (r.month, r.device_id) in out:
            assert abs(out[(r.month, r.device_id)] - r.n) <= 0.005 * totals[r.month]
    months = {m for m, _ in out}
    for m in months:
        assert (m, "gate-hq-lobby-01") in out
