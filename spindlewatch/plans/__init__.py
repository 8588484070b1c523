"""Batch jobs. Each takes a SparkSession and a data directory and returns its main result as a DataFrame.

Jobs that write tables, reports or models also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Scoring jobs take ``model_dir``, which defaults to the data directory.
"""
