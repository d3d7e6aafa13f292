"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

Every job reads its input tables from ``data_dir`` and expresses the whole
computation as one Spark plan.  Where a job's result can be stated in plain
SQL, the module keeps that SQL beside it (``*_SQL`` constants over tables
registered under their own names) so tests can compare both.
"""
