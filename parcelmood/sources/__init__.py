"""Readers and writers for raw tables, CSV exports, the data lake, the dataset and its inbox."""
