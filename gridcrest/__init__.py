"""Gridcrest: predict electricity-demand peaks for many series at once, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
