"""Model jobs: next-week absence risk, late-arrival forecast, arrival anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeclerk.operators import models as ML
from timeclerk.plans.inputs import Inputs


def absence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ML.absence_risk(spark, t.classified, t["employees"])


def late_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ML.late_forecast(spark, t.classified, t["employees"], t["shifts"], t["holidays"])


def arrival_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ML.arrival_anomalies(t.classified, t["employees"], t["shifts"], t.punches)
