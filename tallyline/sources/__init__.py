"""Data sources and sinks: input tables, result tables, topics and files."""
