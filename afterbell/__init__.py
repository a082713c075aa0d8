"""End-of-day market data and news analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from afterbell.desk import Desk
from afterbell.run import Run
from afterbell.session import build_session
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake

# Pickle the few executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Desk", "Inputs", "Lake", "Run", "build_session"]
