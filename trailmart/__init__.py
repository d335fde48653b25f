"""Spark jobs that build data marts, matrices, features and sales metrics from web and shop events."""

__version__ = "0.1.0"
