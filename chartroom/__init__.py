"""Spark jobs for chart catalogs and the releases deployed from them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers used in tasks are serialized with them, and this package
# does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
