"""Batch jobs and reports.

A function that takes `(spark, data_dir)` runs a job on the input tables in that directory and returns
its result. Jobs that write data also take an output directory, which defaults to a new directory
under `spark.checkpoint.dir`. The run time and valuation date default to the current time and date.
The underlying transformations work on any DataFrames.
"""
