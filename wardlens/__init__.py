"""Spark jobs that load, profile, screen and model hourly intensive-care records."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
