"""Approximate dashboard jobs: distinct attendees, arrival quantiles, device use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeclerk.operators import approx as X
from timeclerk.plans.inputs import Inputs


def approx_daily_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.daily_attendees(Inputs(spark, data_dir).classified)


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return X.arrival_quantiles(t.classified, t["employees"], t["shifts"])


def approx_device_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.device_people(Inputs(spark, data_dir).punches)


def approx_busiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.busiest_devices(Inputs(spark, data_dir).punches)
