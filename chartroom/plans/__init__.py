"""Batch jobs that apply operators to the tables in a data directory.

Every job is called as ``job(spark, input_dir)`` and returns its report as a DataFrame. Jobs that
maintain tables also take ``output_dir`` and publish those tables before returning. For other
jobs, the CLI publishes the report under the job's name. Additional options are keyword-only
and are exposed as command-line flags.

``sql/`` contains equivalent DuckDB queries for many of the jobs; the tests compare their results.
"""
