"""Windowed, geofenced analytics on taxi trips, for Spark batch jobs and Structured Streaming."""

__version__ = "0.1.0"
