"""Data sources and sinks: input tables, text files, scratch storage and output tables."""
