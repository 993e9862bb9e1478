"""Structured Streaming jobs.

Each job takes streaming DataFrames and target tables and returns an unstarted writer, so the caller
chooses the trigger and checkpoint location. The exception is the retrying load, which starts its
own query because it needs micro-batches to run even without input. Every sink is idempotent:
replaying a micro-batch after a restart has no effect.
"""
