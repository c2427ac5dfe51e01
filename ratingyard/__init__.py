"""Spark jobs for product reviews in raw files, topics, a warehouse and a versioned cell store."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
