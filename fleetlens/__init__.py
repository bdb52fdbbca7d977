"""Spark jobs that turn monitoring tables into a property graph, a metric store and reports."""

__version__ = "0.1.0"
