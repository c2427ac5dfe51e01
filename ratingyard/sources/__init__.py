"""Readers and writers for files, topics, stored tables and the shared working directory."""
