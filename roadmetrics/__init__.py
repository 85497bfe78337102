"""A Spark data warehouse, reports and models for road-sensor readings."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
