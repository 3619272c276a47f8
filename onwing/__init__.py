"""Remaining-useful-life analytics for fleet sensor telemetry, on Spark."""

__version__ = "0.1.0"
