"""Structured Streaming jobs.

Every job reads its table as a stream of files, keeps a checkpoint folder and
can be stopped and restarted at any point: file sinks commit each batch
exactly once, and keyed tables are merged with an idempotent rule so a
replayed batch writes the same result.
"""
