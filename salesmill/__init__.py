"""Cleaning, reporting, incremental loading and analytics for sales data on Apache Spark."""

__version__ = "0.1.0"
