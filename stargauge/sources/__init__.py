"""Readers and writers for raw input files, typed tables, prediction files and persisted results."""
