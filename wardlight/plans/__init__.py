"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result as a DataFrame.

Jobs that also write files accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB SQL reference queries, which the tests compare with the job output.
"""
