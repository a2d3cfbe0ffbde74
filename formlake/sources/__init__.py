"""Data sources and sinks: datasets, topics and lakehouse tables."""
