"""Sinks: records shaped for external stores, and writers that send them from
the executors in batches.

Each sink is split in two: a pure DataFrame transform that produces the
records to write (testable, and identical for batch and streaming), and a
per-partition writer that opens one client per task and flushes in chunks.
Clients are passed in as factories so any store library can plug in.
"""
