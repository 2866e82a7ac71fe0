"""Structured Streaming jobs that update results incrementally as posts arrive.

Each ``start_...`` function takes a stream and an output folder and returns the running query. The
folder stores both the checkpoint and the results, so restarting with the same folder resumes
where the last run stopped, without losing or duplicating rows. No job sets a watermark, so late
posts are always included.

Without an ``interval``, a query processes the available data and then stops. The ``stream_...``
wrappers take ``(spark, folder)``, run this way on a dataset's tables and return the final result.
"""
