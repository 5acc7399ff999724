"""Attendance and results analytics for recurring game nights, on Apache Spark."""

import sys

from pyspark import cloudpickle

from rollcall.config import Settings, Timeframe

__all__ = ["Settings", "Timeframe"]

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
