"""Streaming jobs that incrementally update a table from an append-only log.

They are called like the batch jobs, and by default stop after processing all available data. Rerunning a job
with the same ``output_dir`` resumes it. Rows may be duplicated or arrive arbitrarily late, so there is no
watermark by default: events are ordered by each log's id, and the result matches that of the batch job.
"""
