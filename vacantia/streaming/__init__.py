"""Structured Streaming jobs that update stored tables incrementally.

Each job reads a table folder as a file stream and writes through `foreachBatch`. Spark can replay a micro-batch after
a restart, so writes are keyed by batch name and replays are skipped: no row is lost or counted twice.
"""
