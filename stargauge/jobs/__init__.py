"""Batch jobs with durable output: prediction files, loaded tables, merges and saved models."""
