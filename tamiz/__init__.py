"""Tamiz: screening studies on Spark, from raw patient collections to model ranking and explanation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors need only NumPy and
# PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
