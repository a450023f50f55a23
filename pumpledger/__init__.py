"""Fuel price history from daily retailer feeds, on Apache Spark."""

__version__ = "0.1.0"
