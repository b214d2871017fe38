"""Structured Streaming jobs over the change feed and the preload staging.

Each job checkpoints its progress, writes through ``foreachBatch`` with an
idempotent merge (a replayed micro-batch changes nothing), and can run
continuously or as ``availableNow`` catch-up runs that stop when caught up.
"""
