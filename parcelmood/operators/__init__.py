"""Domain-agnostic DataFrame operators that scale to any data size."""
