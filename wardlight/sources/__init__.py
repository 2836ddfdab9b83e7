"""Readers for input tables and writers for results, on any file system that Spark supports."""
