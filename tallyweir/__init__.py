"""Personal-finance analytics for many bank accounts, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value, so executors do not need this package installed.
# To keep serialized tasks small, kernels must reference only arrays and plain functions, never model objects.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
