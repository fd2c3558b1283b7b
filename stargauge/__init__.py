"""Predict users' star ratings for businesses with Apache Spark."""

__version__ = "0.1.0"
