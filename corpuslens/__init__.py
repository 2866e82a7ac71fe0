"""Sentiment, language and topic analysis of large collections of posts on Apache Spark.

``functions``   column expressions
``operators``   reusable DataFrame transformations for any text table
``sources``     input tables, CSV exports and stored results
``plans``       batch jobs over a collection of posts
``streaming``   streaming jobs that update results as posts arrive
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
