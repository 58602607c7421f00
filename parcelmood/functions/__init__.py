"""Column expressions for numbers, timestamps, text, distances, prices and latency buckets."""
