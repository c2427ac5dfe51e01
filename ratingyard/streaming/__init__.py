"""Structured Streaming jobs.

Each job takes an input stream or topic and a ``StreamRun`` that defines its output and checkpoint
locations. A companion function taking ``(spark, data_dir)`` replays a stored table through the job,
restarting it between input batches, and returns the stored result.
"""
