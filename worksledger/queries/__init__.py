"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data use a new warehouse under ``spark.checkpoint.dir``. To persist a
warehouse across runs, use ``worksledger.plans`` or the command line.
"""
