"""Retail data quality, sales analysis and demand forecasting on Apache Spark."""

__version__ = "0.1.0"
