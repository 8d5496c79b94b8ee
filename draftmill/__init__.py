"""Spark jobs for daily fantasy basketball and football feeds, models and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
