"""Galeworks: data and model jobs for hourly wind-power forecasting, on Apache Spark."""

__version__ = "0.1.0"
