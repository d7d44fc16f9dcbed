"""Batch jobs and analyses, organized by domain.

Functions that take ``(spark, data_dir)`` are entry points: they load the input tables from a folder and return
the result. The underlying functions take DataFrames and paths, so they can be reused with other data sources.
"""
