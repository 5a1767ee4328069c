"""End-to-end jobs over a folder of source tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters with the
production defaults, reads only the tables and columns it needs and returns
a DataFrame. Where a job has a DuckDB statement of the same result, it sits
beside the job as a ``*_SQL`` constant and the test suite compares the two.
"""
