"""Spark jobs that build a marketplace star schema and its reports."""

__version__ = "0.1.0"
