"""Validation, audit and reporting of versioned trade messages on Apache Spark."""

__version__ = "0.2.0"
