"""Batch jobs over a collection of posts.

Each job takes a SparkSession and the directory containing the collection's tables, and returns a
DataFrame. Jobs that write output also have a variant with explicit input and output paths; the
short form writes to the session's shared scratch directory.

Duplicate rows and duplicate post ids are treated as separate documents unless a job says
otherwise. Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference query,
and the tests compare the two results.
"""
