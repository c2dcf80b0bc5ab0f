"""Learned views of attendance: absence risk, late-arrival forecasts, anomalies.

All three learn from the classified history with grouped aggregates and
bounded per-employee windows (one row per employee and week), so they scale
with the data like the reports do. The absence model is a logistic regression
from ``pyspark.ml`` trained on employee-weeks, which Spark fits with
distributed gradient aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.functions import expressions as E
from timeclerk.operators.calendar import business_days, drop_holidays
from timeclerk.operators.lookups import broadcast_if_small

ABSENCE_CODES = ("A", "LEAVE")
RISK_FEATURES = [
    "absence_rate_4w",
    "absence_rate_12w",
    "late_rate_4w",
    "missing_days_4w",
    "absent_last_week",
]


def week_start(day: str | F.Column) -> F.Column:
    """Monday of the week of ``day``."""
    d = E.col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def employee_weeks(classified: DataFrame, employees: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """One row per employee and week in range with that week's counts.

    Weeks without records are present with zero counts; the grid is generated
    per employee row (employees x weeks), with no join.
    """
    weekly = (
        classified.withColumn("week", week_start("att_date"))
        .groupBy("employee_id", "week")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("status").isin(*ABSENCE_CODES)).alias("absences"),
            F.count_if(F.col("status") == "L").alias("lates"),
        )
    )
    grid = employees.select("employee_id").withColumn(
        "week", F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS")))
    )
    x = grid.join(weekly, ["employee_id", "week"], "left").fillna(0, ["records", "absences", "lates"])
    return x.withColumn("week_index", F.datediff("week", F.lit(first_week)) / 7)


def risk_features(weeks: DataFrame) -> DataFrame:
    """Rolling features from the weeks before each week (never the week itself).

    The window per employee holds one row per week of history.
    """
    w = Window.partitionBy("employee_id").orderBy("week_index")
    prev4, prev12 = w.rowsBetween(-4, -1), w.rowsBetween(-12, -1)

    def rate(num: str, den: str, frame) -> F.Column:
        n, d = F.sum(num).over(frame), F.sum(den).over(frame)
        return F.coalesce(n / F.when(d > 0, d), F.lit(0.0))

    return (
        weeks.withColumn("absence_rate_4w", rate("absences", "records", prev4))
        .withColumn("absence_rate_12w", rate("absences", "records", prev12))
        .withColumn("late_rate_4w", rate("lates", "records", prev4))
        .withColumn("missing_days_4w", F.greatest(F.lit(0), F.lit(20) - F.coalesce(F.sum("records").over(prev4), F.lit(0))).cast("double"))
        .withColumn("absent_last_week", (F.coalesce(F.lag("absences").over(w), F.lit(0)) > 0).cast("double"))
        .withColumn("history_weeks", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("label", (F.col("absences") > 0).cast("double"))
    )


def absence_risk(
    spark: SparkSession,
    classified: DataFrame,
    employees: DataFrame,
    holdout_weeks: int = 4,
    min_history_weeks: int = 8,
) -> DataFrame:
    """Score every active employee's chance of an absence or leave day next week.

    Trains on complete weeks up to ``holdout_weeks`` before the last one,
    measures the area under the ROC curve on the held-out weeks, refits on all
    complete weeks and scores the first week that starts after the last record.
    Weeks in which an employee has no record, such as those before hiring or
    after leaving, teach nothing about absences and are left out.
    """
    bounds = classified.agg(F.min("att_date").alias("lo"), F.max("att_date").alias("hi")).first()
    first_week = bounds.lo - timedelta(days=bounds.lo.weekday())
    last_complete = bounds.hi - timedelta(days=bounds.hi.weekday() + (0 if bounds.hi.weekday() == 6 else 7))
    next_week = bounds.hi + timedelta(days=7 - bounds.hi.weekday())
    weeks = employee_weeks(classified, employees, first_week, next_week)
    feats = risk_features(weeks).persist()
    try:
        usable = feats.where(
            (F.col("history_weeks") >= min_history_weeks)
            & (F.col("week") <= F.lit(last_complete))
            & (F.col("records") > 0)
        )
        cutoff = last_complete - timedelta(days=7 * holdout_weeks)
        assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
        train = assembler.transform(usable.where(F.col("week") <= F.lit(cutoff)))
        test = assembler.transform(usable.where(F.col("week") > F.lit(cutoff)))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            lr.fit(train).transform(test)
        )
        model = lr.fit(assembler.transform(usable))
        active = employees.where(F.lower(F.trim("status")) == "active").select("employee_id")
        upcoming = feats.where(F.col("week") == F.lit(next_week)).join(active, "employee_id")
        scored = model.transform(assembler.transform(upcoming))
        return scored.select(
            "employee_id",
            F.col("week").alias("week_start"),
            vector_to_array("probability")[1].alias("risk_score"),
            *RISK_FEATURES,
            F.lit(float(auc)).alias("holdout_auc"),
        ).orderBy(F.col("risk_score").desc(), "employee_id")
    finally:
        feats.unpersist()


def late_forecast(
    spark: SparkSession,
    classified: DataFrame,
    employees: DataFrame,
    shifts: DataFrame,
    holidays: DataFrame,
    cutoff: date | None = None,
    half_life_days: float = 42.0,
    horizon_days: int = 20,
    prior_weight: float = 20.0,
) -> DataFrame:
    """Expected late arrivals per shift for the working days after ``cutoff``.

    For each shift and weekday, the late rate of clocked arrivals is shrunk
    toward the shift's overall rate (a prior worth ``prior_weight`` arrivals),
    and multiplied by the mean number of clocked arrivals on that weekday. All
    records up to ``cutoff`` count, a day half as much as one ``half_life_days``
    later; holidays, with their few arrivals, don't. ``cutoff`` defaults to the
    last date with records.
    """
    if cutoff is None:
        cutoff = classified.agg(F.max("att_date")).first()[0]
    s = broadcast_if_small(shifts.select("shift_id", "shift_name"))
    hist = (
        drop_holidays(classified.where(F.col("att_date") <= F.lit(cutoff)), holidays, "att_date")
        .where(F.col("clock_in").isNotNull())
        .join(employees.select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .withColumn("weekday", F.dayofweek("att_date"))
    )
    daily = hist.groupBy("shift_id", "shift_name", "weekday", "att_date").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("status") == "L").alias("late")
    )
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), "att_date") / half_life_days)
    by_day = daily.groupBy("shift_id", "shift_name", "weekday").agg(
        F.sum(F.col("late") * weight).alias("late"),
        F.sum(F.col("arrivals") * weight).alias("arrivals"),
        (F.sum(F.col("arrivals") * weight) / F.sum(weight)).alias("mean_arrivals"),
    )
    # The shift-wide rate is summed from the per-weekday rows (at most seven
    # per shift), so the history is read once.
    per_shift = Window.partitionBy("shift_id")
    rates = by_day.withColumn(
        "shift_rate", F.sum("late").over(per_shift) / F.sum("arrivals").over(per_shift)
    ).withColumn(
        "late_rate",
        (F.col("late") + F.lit(prior_weight) * F.col("shift_rate")) / (F.col("arrivals") + F.lit(prior_weight)),
    )
    days = business_days(spark, holidays, cutoff + timedelta(days=1), cutoff + timedelta(days=2 * horizon_days + 14))
    days = days.withColumn("_n", F.row_number().over(Window.orderBy("day"))).where(F.col("_n") <= horizon_days)
    days = broadcast_if_small(days.select("day", F.dayofweek("day").alias("weekday")))
    out = rates.join(days, "weekday")
    return out.select(
        "shift_id",
        "shift_name",
        "day",
        F.col("mean_arrivals").cast("double").alias("expected_arrivals"),
        F.col("late_rate").cast("double").alias("late_rate"),
        (F.col("mean_arrivals") * F.col("late_rate")).cast("double").alias("expected_late"),
    ).orderBy("day", "shift_id")


def arrival_anomalies(
    classified: DataFrame,
    employees: DataFrame,
    shifts: DataFrame,
    punches: DataFrame,
    threshold: float = 3.5,
    badge_tolerance_minutes: int = 15,
) -> DataFrame:
    """Score each clock-in against the employee's own arrival pattern.

    ``score`` is a robust z-score: distance from the employee's median offset
    (minutes from shift start) divided by 1.4826 x the median absolute
    deviation, floored at one minute. ``flag`` names the strongest reason:
    ``unusual_time`` (score above ``threshold``), ``no_badge`` (a clock-in
    with no IN punch that day: possible buddy punching), ``badge_mismatch``
    (first IN punch more than ``badge_tolerance_minutes`` away) or ``ok``.
    Medians are quantile summaries over each employee's records.
    """
    s = broadcast_if_small(shifts.select("shift_id", "shift_start"))
    x = (
        classified.where(F.col("clock_in").isNotNull())
        .join(employees.select("employee_id", "shift_id"), "employee_id")
        .join(s, "shift_id")
        .withColumn(
            "offset_minutes",
            E.whole_seconds(E.at_second_of_day("att_date", "shift_start"), "clock_in").cast("double") / 60.0,
        )
    )
    # Median and median absolute deviation per employee, as windows over the
    # employee's clocked records (at most one per day), so the records are
    # read once.
    emp = Window.partitionBy("employee_id")
    x = x.withColumn("typical_offset", F.percentile_approx("offset_minutes", 0.5, 10_000).over(emp))
    x = x.withColumn("_dev", F.abs(F.col("offset_minutes") - F.col("typical_offset")))
    x = x.withColumn("_mad", F.percentile_approx("_dev", 0.5, 10_000).over(emp)).withColumn(
        "score", F.col("_dev") / F.greatest(F.lit(1.0), F.lit(1.4826) * F.col("_mad"))
    )
    first_in = (
        punches.where(F.col("direction") == "IN")
        .groupBy("employee_id", F.to_date("punch_ts").alias("att_date"))
        .agg(F.min("punch_ts").alias("badge_in"))
    )
    x = x.join(first_in, ["employee_id", "att_date"], "left")
    gap = F.abs(E.whole_minutes("badge_in", "clock_in"))
    flag = (
        F.when(F.col("score") > F.lit(threshold), F.lit("unusual_time"))
        .when(F.col("badge_in").isNull() & F.col("status").isin("P", "L"), F.lit("no_badge"))
        .when(gap > F.lit(badge_tolerance_minutes), F.lit("badge_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return x.select(
        "attendance_id",
        "employee_id",
        "att_date",
        "clock_in",
        "offset_minutes",
        "typical_offset",
        "score",
        "badge_in",
        flag.alias("flag"),
    )
