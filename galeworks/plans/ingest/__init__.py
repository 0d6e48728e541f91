"""Ingest raw generation, weather and installed capacity feeds into validated tables."""
