"""eventide: keyed, windowed, out-of-order event analytics on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames.  Batch tables
replay a stream in its recorded arrival order; the same functions run on
streaming DataFrames wherever Spark allows it (see ``eventide.streaming``).
"""

__version__ = "0.1.0"
