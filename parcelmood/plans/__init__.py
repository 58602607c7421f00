"""Batch jobs that build the training dataset from raw tables and incoming batches."""
