"""Data sources and sinks: files, catalog tables, lineage, runs and models."""
