"""Monitoring of champion models for data drift, performance drift and missing ground truth."""
