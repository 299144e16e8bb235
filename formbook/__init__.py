"""Horse-racing analytics on Spark, from ingesting zipped result charts to comparing win models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
