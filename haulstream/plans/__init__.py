"""Batch jobs and reports.

Each job is a function that takes DataFrames, topics and tables. Its ``run_*`` entry point takes ``(spark, data_dir)``,
reads the inputs from that directory, writes any output to a new workspace, and returns the result.
"""
