"""Structured Streaming versions of the counting jobs.

Sources read a folder of parquet files as they land (or replay a table in
arrival order); sinks write every micro-batch under its epoch id through
``foreachBatch``, so a restarted query neither loses nor repeats rows.
"""
