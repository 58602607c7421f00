"""Exploratory and operational reports, as tables."""
