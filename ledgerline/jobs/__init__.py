"""Batch jobs: incremental loads, mart refreshes and the daily run."""
