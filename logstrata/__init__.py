"""Layered processing and analysis of web-server access logs on Spark."""

__version__ = "0.1.0"
