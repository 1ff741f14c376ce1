"""Retail medallion pipeline on Spark: loads landed files into bronze, silver and gold tables and builds reports."""

__version__ = "0.2.0"
