"""Descriptive statistics and statistical tests on historical data."""
