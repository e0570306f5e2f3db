"""Find duplicate and near-duplicate images in large collections with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with the tasks that call them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
