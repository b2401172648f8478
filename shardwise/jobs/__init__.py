"""Built-in jobs, grouped by dataset.

Most jobs provide a function that takes DataFrames or paths, plus a ``(spark, data_dir)`` wrapper
that runs it on the standard tables. A ``.sql`` file next to a job contains the DuckDB reference
query that tests validate its output against.
"""
