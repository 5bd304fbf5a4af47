"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new subdirectory of the shared
directory. Each ``<name>_sql`` module holds the reference SQL queries that tests compare ``<name>`` against.
"""
