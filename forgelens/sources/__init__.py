"""Data sources and sinks: input tables, JSON documents and stored tables."""
