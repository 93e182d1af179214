"""Structured Streaming ingest and continuously maintained results.

Log batches arrive as files; each micro-batch is merged into day-partitioned
tables with idempotent writes keyed by the micro-batch id, so a restart from
the checkpoint replays at most the last batch and never double counts.
"""
