"""Forecourt: Apache Spark pipelines for parsing used-car ads and estimating fair prices."""

__version__ = "0.1.0"
