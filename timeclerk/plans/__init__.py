"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Parameters default to the month the reports were specified for; pass others
to run a different period.
"""
