"""Scoring of requests and forecasts with each state's champion model."""
