"""Badge-punch feed: load, daily summaries, intervals, double taps and traffic.

The punch feed is the largest table and is skewed on ``device_id`` (one lobby
gate takes a large share) and carries NULL ``employee_id`` for unreadable
badges. Two rules follow from that:

* every per-device or per-hour figure is a grouped aggregate, which Spark
  pre-aggregates inside each task before the shuffle, so a hot device costs
  one partial row per task rather than all its punches in one task;
* NULL employee ids are salted in the join on ``employee_id``: in an outer
  join they would otherwise all hash to the same task.

Per-employee sequences (previous / next punch) are windowed per employee and
hour and stitched across hours through each hour's first and last punch, so no
employee's whole history has to be held by one window task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.sources.schemas import PUNCH_COLUMNS

DIRECTIONS = ("IN", "OUT")


@dataclass
class PunchLoad:
    kept: DataFrame
    rejected: DataFrame


def _known_ids(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id").where(F.col("employee_id").isNotNull()).withColumn(
        "_known", F.lit(True)
    )


# Number of join keys unreadable badges are spread over (see below).
NULL_BADGE_SPREAD = 64


def distinct_punches_with_employee(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Raw punches with re-uploaded copies dropped and ``_known`` telling
    whether the badge belongs to an employee (false for NULL ids).

    Copies are identical rows, so ``distinct`` drops them; it runs before the
    join so its partial aggregation collapses copies inside each input task.
    The employee lookup joins on (employee_id, salt): known badges carry salt
    0, unreadable ones (NULL id, never a match) a salt from their punch id,
    so they spread over many join tasks instead of all hashing to one, and
    the punches are read once.
    """
    salt = F.when(
        F.col("employee_id").isNull(), F.lit(1) + F.pmod(F.xxhash64("punch_id"), F.lit(NULL_BADGE_SPREAD))
    ).otherwise(F.lit(0))
    known = _known_ids(employees).withColumn("_salt", F.lit(0).cast("bigint"))
    x = (
        punches.distinct()
        .withColumn("_salt", salt.cast("bigint"))
        .join(known, ["employee_id", "_salt"], "left")
        .withColumn("_known", F.coalesce("_known", F.lit(False)))
    )
    return x.select(*PUNCH_COLUMNS, "_known")


def flag_punches(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct punches with ``_known`` and ``_bad_dir`` flags and the cleaned direction."""
    x = distinct_punches_with_employee(punches, employees).withColumn("_dir", E.clean_code("direction"))
    return x.withColumn("_bad_dir", ~F.coalesce(F.col("_dir").isin(*DIRECTIONS), F.lit(False)))


def load_punches(punches: DataFrame, employees: DataFrame) -> PunchLoad:
    """Accepted punches (known employee, direction IN or OUT after trimming and
    upper-casing) and rejected ones with reasons ``unknown_employee`` and
    ``bad_direction``. Double taps and clock drift are kept as they are."""
    return split_punches(flag_punches(punches, employees))


def accepted_with_copies(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Accepted punches of ``load_punches``, with re-uploaded copies left in.

    For figures that copies don't change, such as the first and last punch of a day:
    finding the copies would move every column of every punch between tasks.
    """
    x = punches.withColumn("direction", E.clean_code("direction")).where(F.col("direction").isin(*DIRECTIONS))
    return x.join(employees.select("employee_id"), "employee_id", "left_semi").select(*PUNCH_COLUMNS)


def decided_punches(x: DataFrame) -> DataFrame:
    """All flagged punches with the ``reasons`` against them, null where one is accepted.

    Accepted punches have the cleaned direction, the others are as received.
    """
    reasons = F.filter(
        F.array(
            F.when(~F.col("_known"), F.lit("unknown_employee")),
            F.when(F.col("_bad_dir"), F.lit("bad_direction")),
        ),
        lambda r: r.isNotNull(),
    )
    ok = F.col("_known") & ~F.col("_bad_dir")
    x = x.withColumn("reasons", F.when(~ok, reasons))
    return x.withColumn("direction", F.when(ok, F.col("_dir")).otherwise(F.col("direction"))).select(*PUNCH_COLUMNS, "reasons")


def split_punches(x: DataFrame) -> PunchLoad:
    ok = F.col("_known") & ~F.col("_bad_dir")
    return PunchLoad(kept=decided_punches(x.where(ok)).drop("reasons"), rejected=decided_punches(x.where(~ok)))


def daily_first_in_last_out(punches: DataFrame) -> DataFrame:
    """Per employee and calendar date of ``punch_ts``: earliest IN, latest OUT
    and number of punches."""
    return (
        punches.withColumn("att_date", F.to_date("punch_ts"))
        .groupBy("employee_id", "att_date")
        .agg(
            F.min(F.when(F.col("direction") == "IN", F.col("punch_ts"))).alias("clock_in"),
            F.max(F.when(F.col("direction") == "OUT", F.col("punch_ts"))).alias("clock_out"),
            F.count(F.lit(1)).alias("punches"),
        )
    )


def with_neighbours(punches: DataFrame, by: str = "employee_id", carried: tuple[str, ...] = ("direction",)) -> DataFrame:
    """Each punch with ``prev`` and ``next``: the adjacent punches of the same
    employee (or another column, ``by``) in (punch_ts, punch_id) order, as structs
    with the ``carried`` columns, NULL at the ends.

    Rows are windowed per employee and hour, so one window task holds at most
    one badge's punches of one hour (even a faulty reader repeating a badge
    cannot pile a whole history into one task, nor a busy gate all its days).
    The hours are stitched through their ends alone: the first punch of an hour takes
    as ``prev`` the last punch of that employee's previous active hour, and the last
    punch takes the next active hour's first punch as ``next``. Punches without a time
    or without an employee have no neighbours and are left out.
    """
    columns = ["punch_ts", "punch_id", *carried]

    def adjacent(step, window) -> F.Column:
        # Built from single columns, so that no copy of them moves between tasks as a struct.
        return F.when(step(F.lit(True)).over(window), F.struct(*[step(c).over(window).alias(c) for c in columns]))

    p = punches.where(F.col(by).isNotNull() & F.col("punch_ts").isNotNull()).withColumn("_hour", E.hour_start("punch_ts"))
    in_hour = Window.partitionBy(by, "_hour").orderBy(*columns)
    p = p.withColumns({"prev": adjacent(F.lag, in_hour), "next": adjacent(F.lead, in_hour)}).drop("_hour")
    inside = F.col("prev").isNotNull() & F.col("next").isNotNull()
    # At most two punches an hour. Of equal ones the first has no ``prev`` yet.
    ends = Window.partitionBy(by).orderBy(*columns, F.col("prev").isNotNull())
    stitched = p.where(~inside).withColumns({
        "prev": F.coalesce("prev", adjacent(F.lag, ends)),
        "next": F.coalesce("next", adjacent(F.lead, ends)),
    })
    return p.where(inside).unionByName(stitched)


def work_intervals(punches: DataFrame) -> DataFrame:
    """IN punches immediately followed by an OUT punch of the same employee."""
    x = with_neighbours(punches).where((F.col("direction") == "IN") & (F.col("next.direction") == "OUT"))
    return x.select(
        "employee_id",
        F.col("punch_id").alias("in_punch_id"),
        F.col("punch_ts").alias("start_ts"),
        F.col("next.punch_ts").alias("end_ts"),
        E.whole_minutes("punch_ts", "next.punch_ts").alias("minutes"),
        F.to_date("punch_ts").alias("work_date"),
    )


def double_taps(punches: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Punches whose previous punch of the same employee has the same direction
    and is at most ``max_gap_seconds`` earlier."""
    x = with_neighbours(punches).withColumn("gap_seconds", E.whole_seconds("prev.punch_ts", "punch_ts"))
    x = x.where(
        (F.col("prev.direction") == F.col("direction")) & (F.col("gap_seconds") <= F.lit(max_gap_seconds))
    )
    return x.select(
        "punch_id",
        F.col("prev.punch_id").alias("previous_punch_id"),
        "employee_id",
        "direction",
        "gap_seconds",
    )


def buddy_pairs(punches: DataFrame, max_gap_seconds: int = 10, least_days: int = 3) -> DataFrame:
    """Pairs of employees whose badges follow each other at a device on several days.

    A joint swipe is a punch and the very next one at the same device, by another
    employee, in the same direction and at most ``max_gap_seconds`` later.
    """
    x = with_neighbours(punches, "device_id", ("direction", "employee_id")).where(
        (F.col("next.employee_id") != F.col("employee_id"))
        & (F.col("next.direction") == F.col("direction"))
        & (E.whole_seconds("punch_ts", "next.punch_ts") <= F.lit(max_gap_seconds))
    )
    pair = [
        F.least("employee_id", "next.employee_id").alias("employee_a"),
        F.greatest("employee_id", "next.employee_id").alias("employee_b"),
    ]
    by_day = x.groupBy(*pair, F.to_date("punch_ts").alias("_day")).agg(F.count(F.lit(1)).alias("_swipes"))
    pairs = by_day.groupBy("employee_a", "employee_b").agg(F.count(F.lit(1)).alias("days"), F.sum("_swipes").alias("swipes"))
    return pairs.where(F.col("days") >= F.lit(least_days))


def peak_occupancy(intervals: DataFrame) -> DataFrame:
    """Per day the most people on site at one moment, and the first such moment.

    ``intervals`` has ``start_ts`` and ``end_ts``; the end itself is no longer on site.
    Arrivals and departures become one change for each moment. Changes are summed within
    their hour and start from the number of people still there when it began, so a task
    holds the moments of some hours, never all of a day. Every midnight is a moment too,
    which covers people who stay over whole days.
    """
    stays = intervals.where(F.col("start_ts") < F.col("end_ts"))
    ends = F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")),
    )
    changes = stays.select(F.inline(ends)).groupBy("ts").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("_hour", E.hour_start("ts"))
    hours = changes.groupBy("_hour").agg(F.sum("change").alias("change"))
    # Whoever is there over midnight came in or before an hour that changed the number of
    # people, and leaves in or after another, so these hours span all midnights that count.
    days = hours.where("change <> 0").agg(F.to_date(F.min("_hour")).alias("a"), F.to_date(F.max("_hour")).alias("b"))
    midnights = days.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b").cast("array<timestamp_ntz>")).alias("ts"))
    midnights = midnights.select("ts", F.lit(0).alias("change"), F.col("ts").alias("_hour"))
    moments = changes.unionByName(midnights)
    hours = hours.unionByName(midnights.drop("ts")).groupBy("_hour").agg(F.sum("change").alias("_net"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_there"))
    so_far = F.sum("change").over(Window.partitionBy("_hour").orderBy("ts"))
    # Every hour is found. An inner join would add a filter to ``changes`` here but not
    # above, and the stays would be computed twice.
    people = moments.withColumn("_so_far", so_far).join(hours, "_hour", "left").withColumn("people", F.col("_there") + F.col("_so_far"))
    peak = people.groupBy(F.to_date("ts").alias("day")).agg(F.min(F.struct((-F.col("people")).alias("less"), "ts")).alias("_peak"))
    return peak.select(
        "day", (-F.col("_peak.less")).alias("peak_people"), F.col("_peak.ts").alias("peak_ts")
    ).where(F.col("peak_people") > 0)


def hourly_traffic(punches: DataFrame) -> DataFrame:
    """Punches, distinct people, INs and OUTs per device and hour."""
    return (
        punches.withColumn("hour", E.hour_start("punch_ts"))
        .groupBy("device_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("punches"),
            F.countDistinct("employee_id").alias("people"),
            F.count_if(F.col("direction") == "IN").alias("ins"),
            F.count_if(F.col("direction") == "OUT").alias("outs"),
        )
    )


def late_uploads(raw_punches: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per device: punches received more than ``threshold_seconds`` after they
    happened, the worst delay in whole minutes and the first late arrival."""
    x = raw_punches.select("device_id", "punch_id", "punch_ts", "received_at").distinct().withColumn(
        "_late", E.whole_seconds("punch_ts", "received_at") > F.lit(threshold_seconds)
    )
    agg = x.groupBy("device_id").agg(
        F.count_if("_late").alias("late_punches"),
        F.max(E.whole_minutes("punch_ts", "received_at")).alias("max_delay_minutes"),
        F.min(F.when(F.col("_late"), F.col("received_at"))).alias("first_late_received"),
    )
    return agg.where(F.col("late_punches") > 0)


def unknown_badges(raw_punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Per device and day: unreadable (NULL id) and unmatched (unknown id) punches."""
    x = distinct_punches_with_employee(raw_punches, employees).where(~F.col("_known"))
    agg = (
        x.withColumn("punch_date", F.to_date("punch_ts"))
        .groupBy("device_id", "punch_date")
        .agg(
            F.count_if(F.col("employee_id").isNull()).alias("unreadable"),
            F.count_if(F.col("employee_id").isNotNull()).alias("unmatched"),
        )
    )
    return agg


def reconcile(classified: DataFrame, daily: DataFrame, tolerance_minutes: int = 5) -> DataFrame:
    """Full comparison of attendance records with punch-derived days.

    ``issue`` is ``no_record`` (punches only), ``no_punches`` (a P or L record
    without punches), ``clock_in_mismatch`` (clock-ins more than the tolerance
    apart, or a P/L record whose clock-ins cannot be compared) or ``ok``.
    """
    a = classified.select(
        "employee_id", "att_date", "status", F.col("clock_in").alias("record_clock_in"), F.lit(True).alias("_a")
    )
    d = daily.select("employee_id", "att_date", F.col("clock_in").alias("punch_clock_in"), F.lit(True).alias("_d"))
    x = a.join(d, ["employee_id", "att_date"], "full")
    diff = E.whole_minutes("punch_clock_in", "record_clock_in")
    worked = F.col("status").isin("P", "L")
    issue = (
        F.when(F.col("_a").isNull(), F.lit("no_record"))
        .when(F.col("_d").isNull(), F.when(worked, F.lit("no_punches")).otherwise(F.lit("ok")))
        .when((diff.isNull() & worked) | (F.abs(diff) > F.lit(tolerance_minutes)), F.lit("clock_in_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return x.select(
        "employee_id",
        "att_date",
        "status",
        "record_clock_in",
        "punch_clock_in",
        diff.alias("in_minutes_diff"),
        issue.alias("issue"),
    )
