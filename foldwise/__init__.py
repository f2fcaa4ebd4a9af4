"""Tabular classification on Spark: profile, split, encode, cross-fit, tune, blend and stack."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so that executors do not need this package installed.
# Type aliases cannot be pickled this way, so modules that use one in executor-side code must postpone annotations.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
