"""Feature preparation, training, evaluation, persistence and inference for satisfaction models."""
