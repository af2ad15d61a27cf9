"""Cohort and spend analytics for mobile user acquisition, on Spark."""

__version__ = "0.1.0"
