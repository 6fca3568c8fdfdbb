"""Jobs over the event tables.  Each job takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns its result DataFrame.

Where a job's result can be stated in plain SQL, the module carries that SQL
as a constant next to the job (named ``<JOB>_SQL``); the tests run it on
DuckDB over the same tables and compare.
"""
