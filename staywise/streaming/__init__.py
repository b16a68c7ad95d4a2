"""Structured Streaming jobs.

Each job streams the files of its input tables, processes all available data and returns its result
table. When rerun with the same output folder, it resumes from its checkpoint and processes only new
files, so it can be scheduled at any frequency. There are no watermarks, so late data is never dropped
and the result matches a batch run over the same files.
"""
