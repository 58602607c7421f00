"""Marketplace order features, satisfaction models and scoring streams on Apache Spark."""

__version__ = "0.1.0"
