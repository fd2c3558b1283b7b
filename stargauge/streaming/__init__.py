"""Structured Streaming jobs that keep tables and predictions current as data arrives."""
