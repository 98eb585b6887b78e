"""Stock portfolio loading, profit reporting and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from lotwise.errors import InvalidInputError, NoExecutedOrdersError
from lotwise.session import build_session
from lotwise.tariff import STANDARD_TARIFF, Tariff

__all__ = [
    "STANDARD_TARIFF",
    "InvalidInputError",
    "NoExecutedOrdersError",
    "Tariff",
    "build_session",
]

# Pickle the package by value so its code ships with task closures and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
