"""Structured Streaming forms of the jobs.

The batch jobs replay recorded tables; the functions here run the same logic
on streaming DataFrames (``spark.readStream``), with watermarks, stateful
operators and checkpointed sinks so a restarted query neither loses nor
repeats output.
"""
