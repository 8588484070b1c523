"""Streaming jobs that read a table's Parquet files as they arrive and incrementally update output tables.

By default, a job processes all available data and returns its final table; with ``interval``, such as "30 seconds",
it keeps polling instead. Restarting with the same ``output_dir`` resumes from the checkpoint without losing or
duplicating rows. ``files_per_batch`` limits the number of files per micro-batch.
"""
