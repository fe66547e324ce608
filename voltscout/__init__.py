"""Analytics for electric-vehicle markets and charging networks on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
