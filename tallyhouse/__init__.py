"""Spark jobs that compute month-end customer metrics for a commercial bank.

Every job exists in two forms: a transformation from DataFrames to a DataFrame, and a function of
``(spark, data_dir)`` that reads the source tables and runs it. ``tallyhouse.catalog`` lists the latter.
"""

__version__ = "0.1.0"
