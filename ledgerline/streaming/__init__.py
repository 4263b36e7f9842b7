"""Structured Streaming jobs over landing folders.

They need immutable files: the streaming file source remembers paths it has
processed, so a file rewritten under the same name would be missed. Landing
archives with one folder per arrival (``<root>/<arrival>/<object key>``)
satisfy that. Each micro-batch is handed to the batch code through
``foreachBatch``, and every write commits through the tables' manifests
keyed by the micro-batch id, so a batch replayed after a failure is applied
once. Progress survives restarts through the checkpoint location.
"""
