"""Batch jobs, grouped by domain.

Every job is a function that takes a SparkSession and the input table directory, and returns a
DataFrame. Jobs that also write files take an ``output_dir``, which defaults to a new directory
under the cluster's shared directory. The jobs are accompanied by plain DuckDB reference queries,
which the tests use to verify their results.
"""
