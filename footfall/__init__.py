"""Clickstream validation, cleaning and analytics for a web shop, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
