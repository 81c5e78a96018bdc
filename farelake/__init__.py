"""Collect, clean, store and analyse air fares with Apache Spark."""

__version__ = "0.1.0"
