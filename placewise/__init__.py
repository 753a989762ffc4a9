"""Disability prevalence and its socioeconomic drivers, by place and year, on Apache Spark."""

__version__ = "0.1.0"
