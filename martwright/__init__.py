"""Turns raw operational tables into tested, analysis-ready marts with PySpark."""

__version__ = "0.1.0"
