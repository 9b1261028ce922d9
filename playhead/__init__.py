"""Playback telemetry analytics on Spark: collection, sessions, reports, repairs and alerts."""

__version__ = "0.1.0"
